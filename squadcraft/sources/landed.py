"""Readers for the landed league tables.

Landed documents arrive as Parquet (or JSON lines with the same fields). Every table has a
declared schema so that JSON and streaming reads never infer types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

HISTORY_ENTRY_DDL = (
    "element BIGINT, fixture BIGINT, opponent_team BIGINT, total_points BIGINT, was_home BOOLEAN, "
    "kickoff_time STRING, team_h_score BIGINT, team_a_score BIGINT, round BIGINT, minutes BIGINT, "
    "goals_scored BIGINT, assists BIGINT, clean_sheets BIGINT, goals_conceded BIGINT, "
    "own_goals BIGINT, penalties_saved BIGINT, penalties_missed BIGINT, yellow_cards BIGINT, "
    "red_cards BIGINT, saves BIGINT, bonus BIGINT, bps BIGINT, influence STRING, "
    "creativity STRING, threat STRING, ict_index STRING, starts BIGINT, expected_goals STRING, "
    "expected_assists STRING, expected_goal_involvements STRING, expected_goals_conceded STRING, "
    "value BIGINT, transfers_balance BIGINT, selected BIGINT, transfers_in BIGINT, "
    "transfers_out BIGINT"
)

SCHEMAS = {
    "teams": "id BIGINT, code BIGINT, league_id BIGINT, name STRING, short_name STRING, strength BIGINT",
    "elements": (
        "id BIGINT, web_name STRING, first_name STRING, second_name STRING, element_type BIGINT, "
        "team BIGINT, team_code BIGINT, now_cost BIGINT, selected_by_percent STRING, "
        "chance_of_playing_next_round BIGINT, chance_of_playing_this_round BIGINT, status STRING, "
        "news STRING, league_id BIGINT, fetched_at TIMESTAMP"
    ),
    "fixtures": (
        "id BIGINT, event BIGINT, finished BOOLEAN, team_h BIGINT, team_a BIGINT, "
        "team_h_difficulty BIGINT, team_a_difficulty BIGINT, team_h_score BIGINT, "
        "team_a_score BIGINT, kickoff_time STRING, league_id BIGINT"
    ),
    "summaries": (
        f"element BIGINT, league_id BIGINT, fetched_at TIMESTAMP, history ARRAY<STRUCT<{HISTORY_ENTRY_DDL}>>"
    ),
    "bootstrap": (
        "league_id BIGINT, fetched_at TIMESTAMP, events ARRAY<STRUCT<id BIGINT, name STRING, "
        "deadline_time STRING, finished BOOLEAN, is_current BOOLEAN, is_next BOOLEAN>>"
    ),
    "picks": (
        "entry BIGINT, event BIGINT, league_id BIGINT, fetched_at TIMESTAMP, active_chip STRING, "
        "picks ARRAY<STRUCT<element BIGINT, position BIGINT, multiplier BIGINT, is_captain BOOLEAN, "
        "is_vice_captain BOOLEAN>>, entry_history STRUCT<event BIGINT, points BIGINT, "
        "total_points BIGINT, bank BIGINT, value BIGINT, event_transfers BIGINT, "
        "event_transfers_cost BIGINT, points_on_bench BIGINT>"
    ),
    "scenarios": (
        "request_id BIGINT, league_id BIGINT, entry BIGINT, use_my_team BOOLEAN, squad STRING, "
        "free_transfers BIGINT, bank BIGINT, budget BIGINT, horizon BIGINT, discount DOUBLE, "
        "submitted_at TIMESTAMP"
    ),
}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed table; JSON reads use the declared schema instead of inference."""
    path = table_path(root, name, fmt)
    if fmt == "json":
        return spark.read.schema(SCHEMAS[name]).json(path)
    return spark.read.parquet(path)


@dataclass
class League:
    """Lazy handles on the landed tables under one folder."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.fmt)

    @property
    def teams(self) -> DataFrame:
        return self.table("teams")

    @property
    def elements(self) -> DataFrame:
        return self.table("elements")

    @property
    def fixtures(self) -> DataFrame:
        return self.table("fixtures")

    @property
    def summaries(self) -> DataFrame:
        return self.table("summaries")

    @property
    def bootstrap(self) -> DataFrame:
        return self.table("bootstrap")

    @property
    def picks(self) -> DataFrame:
        return self.table("picks")

    @property
    def scenarios(self) -> DataFrame:
        return self.table("scenarios")
