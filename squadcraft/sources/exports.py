"""League tables as CSV exports with a header line, written and read without loss.

Text keeps its spaces, quotes, backslashes and line breaks, and null stays different from empty text.
Columns are found by the names in the header, in whatever order a file has them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

#: The declared columns of each export; files may hold more.
EXPORTS = {
    "players": (
        "player_id BIGINT, player_name STRING, first_name STRING, second_name STRING, element_type BIGINT, team_id BIGINT, "
        "team_code BIGINT, now_cost BIGINT, selected_by_percent DOUBLE, chance_of_playing_next_round BIGINT, "
        "chance_of_playing_this_round BIGINT, league_id BIGINT"
    ),
    "histories": (
        "player_id BIGINT, fixture_id BIGINT, gameweek BIGINT, opponent_team BIGINT, total_points BIGINT, was_home BOOLEAN, "
        "kickoff_time STRING, team_h_score BIGINT, team_a_score BIGINT, minutes BIGINT, goals_scored BIGINT, assists BIGINT, "
        "clean_sheets BIGINT, goals_conceded BIGINT, own_goals BIGINT, penalties_saved BIGINT, penalties_missed BIGINT, "
        "yellow_cards BIGINT, red_cards BIGINT, saves BIGINT, bonus BIGINT, bps BIGINT, influence DOUBLE, creativity DOUBLE, "
        "threat DOUBLE, ict_index DOUBLE, expected_goals DOUBLE, expected_assists DOUBLE, expected_goal_involvements DOUBLE, "
        "expected_goals_conceded DOUBLE, value BIGINT, transfers_balance BIGINT, selected BIGINT, transfers_in BIGINT, "
        "transfers_out BIGINT"
    ),
    "fixtures": (
        "fixture_id BIGINT, gameweek BIGINT, finished BOOLEAN, team_h BIGINT, team_a BIGINT, team_h_difficulty BIGINT, "
        "team_a_difficulty BIGINT"
    ),
    "clubs": "team_id BIGINT, team_code BIGINT, team_name STRING, team_name_short STRING",
}

_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_export(table: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write a table as gzipped CSV files with a header line: null as nothing, empty text as a pair of quotes.

    Files with line breaks in their texts are read one per task, so a file takes ``rows_per_file`` rows at most.
    """
    table.write.options(**_FORMAT, maxRecordsPerFile=rows_per_file, compression="gzip").csv(path)


def read_export(spark: SparkSession, path: str, columns: str, line_breaks: bool = True) -> DataFrame:
    """Read the ``columns`` (a DDL list) of CSV files with a header line, in the order and types declared.

    A value that doesn't fit its type fails the read, and so does a declared column that the header lacks.
    Without ``line_breaks`` in texts, large files are split over several tasks.
    """
    declared = StructType.fromDDL(columns)
    present = spark.read.options(**_FORMAT, multiLine=line_breaks).csv(path).columns
    if missing := [f.name for f in declared if f.name not in present]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    types = {f.name: f for f in declared}
    schema = StructType([types.get(name, StructField(name, StringType())) for name in present])
    # Unquoted nothing is null. The reader knows null by a text of its choice; a new random one stands in no file.
    options = {"nullValue": uuid.uuid4().hex, "emptyValue": "", "mode": "FAILFAST", "multiLine": line_breaks}
    return spark.read.schema(schema).options(**_FORMAT, **options).csv(path).select(*declared.names)


def read_exports(spark: SparkSession, root: str, line_breaks: bool = True) -> dict[str, DataFrame]:
    """The exports under ``root``, each a file or folder named after its table (``players.csv`` and so on)."""
    return {name: read_export(spark, f"{root.rstrip('/')}/{name}.csv", columns, line_breaks) for name, columns in EXPORTS.items()}
