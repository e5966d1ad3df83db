"""Streaming ingest jobs: history upserts, manager state and the current player snapshot.

Each job reads a landing folder as a stream, keeps the latest landing per key in the state
store, and can be stopped and restarted on the same checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadcraft.functions.text import decimal_or_null
from squadcraft.operators.histories import typed_entries
from squadcraft.operators.managers import state_columns
from squadcraft.operators.rolling import PLAYER_STATS, rolling_form, rolling_name
from squadcraft.sources import reference_sql as rs
from squadcraft.sources.landed import SCHEMAS
from squadcraft.streaming.latest import read_latest, run_latest

HISTORY_KEY = ["player_id", "fixture_id"]


def _landings(spark: SparkSession, table: str, landing_dir: str, files_per_batch: int | None) -> DataFrame:
    """The landed files as a stream; all waiting files form one micro-batch unless a limit is given."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def history_upserts(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Upserted history by (player, fixture): values of the latest document holding the entry."""
    docs = _landings(spark, "summaries", landing_dir, files_per_batch)
    entries = docs.select("fetched_at", F.inline("history")).select(
        F.col("element").alias("player_id"), F.col("fixture").alias("fixture_id"),
        F.col("round").alias("gameweek"), F.col("fetched_at").alias("source_fetched_at"),
        "total_points", "minutes", "bonus", decimal_or_null(F.col("expected_goals")).alias("expected_goals"),
    )
    run_latest(entries, HISTORY_KEY, ["source_fetched_at"], sink_dir, checkpoint_dir)
    return read_latest(spark, sink_dir, HISTORY_KEY, ["source_fetched_at"])


def player_forms(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Every player's five-gameweek form, one row per match, kept up to date with each micro-batch.

    A micro-batch adds its matches to the stored ones and computes anew the form of the players it names, and
    only theirs; so a late or corrected match reaches every row whose window holds it. A match without a
    gameweek has null form and counts in no window.
    """
    columns = [*HISTORY_KEY, "gameweek", *PLAYER_STATS]
    docs = _landings(spark, "summaries", landing_dir, files_per_batch)
    entries = typed_entries(docs.select("fetched_at", F.inline("history")), carry=("fetched_at",), columns=columns)
    matches, forms = f"{sink_dir}/matches", f"{sink_dir}/forms"

    def form(appended: DataFrame) -> DataFrame:
        known = read_latest(spark, matches, HISTORY_KEY, ["fetched_at"]).join(
            appended.select("player_id").distinct(), "player_id", "left_semi")
        rolled = rolling_form(known, ["player_id"], 5, PLAYER_STATS, keep=[*HISTORY_KEY, "gameweek"])
        return rolled.select(*HISTORY_KEY, "gameweek", *[
            F.when(F.col("gameweek").isNotNull(), F.col(c)).alias(c) for c in rolled.columns if c not in (*HISTORY_KEY, "gameweek")])

    run_latest(entries, HISTORY_KEY, ["fetched_at"], matches, checkpoint_dir, form, forms)
    return read_latest(spark, forms, HISTORY_KEY, ["batch"]).drop("batch")


def manager_states(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Per manager, the state of the picks document of the largest event, then latest landing."""
    docs = _landings(spark, "picks", landing_dir, files_per_batch)
    rows = docs.select("entry", "event", "fetched_at", "league_id", *state_columns())
    run_latest(rows, ["entry"], ["event", "fetched_at"], sink_dir, checkpoint_dir)
    return read_latest(spark, sink_dir, ["entry"], ["event", "fetched_at"]).select(
        "entry", "event", "league_id", "squad_ids", "captain_id", "vice_captain_id", "bank", "free_transfers")


def current_player_stream(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """The current player snapshot: per id, the landing with the latest ``fetched_at``."""
    docs = _landings(spark, "elements", landing_dir, files_per_batch)
    rows = docs.select(
        F.col("id").alias("player_id"), F.col("web_name").alias("player_name"), F.col("team").alias("team_id"),
        "now_cost", "element_type", "chance_of_playing_next_round", "fetched_at",
    )
    run_latest(rows, ["player_id"], ["fetched_at"], sink_dir, checkpoint_dir)
    return read_latest(spark, sink_dir, ["player_id"], ["fetched_at"]).select(
        "player_id", "player_name", "team_id", "now_cost", "element_type", "chance_of_playing_next_round",
        "fetched_at")


# --- reference SQL (DuckDB): the tables the streams converge to --------------------------------

STREAM_PLAYER_FORM_SQL = f"""
WITH raw_ent AS (SELECT doc_league, fetched_at, e.* FROM (SELECT league_id AS doc_league, fetched_at, unnest(history) AS e FROM summaries)),
     {rs.HIST.replace("doc_league AS league_id", "doc_league AS league_id, fetched_at")},
     m AS (SELECT * FROM hist QUALIFY row_number() OVER (PARTITION BY player_id, fixture_id ORDER BY fetched_at DESC) = 1)
SELECT player_id, fixture_id, gameweek,
       {", ".join(f"CASE WHEN gameweek IS NOT NULL THEN avg(CAST({s} AS DOUBLE)) OVER w END AS {rolling_name(s, 5)}" for s in PLAYER_STATS)}
FROM m WINDOW w AS (PARTITION BY player_id ORDER BY gameweek RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

STREAM_HISTORY_UPSERTS_SQL = r"""
WITH u AS (SELECT fetched_at, unnest(history) AS e FROM summaries)
SELECT e.element AS player_id, e.fixture AS fixture_id, e.round AS gameweek, fetched_at AS source_fetched_at,
       e.total_points AS total_points, e.minutes AS minutes, e.bonus AS bonus,
       CASE WHEN regexp_full_match(regexp_replace(e.expected_goals, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(regexp_replace(e.expected_goals, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS expected_goals
FROM u QUALIFY row_number() OVER (PARTITION BY e.element, e.fixture ORDER BY fetched_at DESC) = 1
"""

STREAM_CURRENT_PLAYERS_SQL = """
SELECT id AS player_id, web_name AS player_name, team AS team_id, now_cost, element_type,
       chance_of_playing_next_round, fetched_at
FROM elements QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
"""
