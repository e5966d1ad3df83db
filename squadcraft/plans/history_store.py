"""Stored match-history table maintained by upserting summary landings.

Each landing (a set of summary documents) is merged on (player_id, fixture_id): an entry's values
come from the latest ``fetched_at`` document that contains it, and entries missing from a newer
document keep their older values. Applying a landing only appends its typed entries as a new
delta (cost grows with the landing, not with the table); the table is the latest row per key
over all deltas, an aggregate that Spark combines map-side. Keeping the latest row makes the
merge idempotent and order-free: re-applying a batch, or applying landings late, changes
nothing. A document whose entries the store already holds is skipped when landed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadcraft.operators.histories import HISTORY_COLUMNS, explode_entries, typed_entries
from squadcraft.operators.snapshots import latest_per_key
from squadcraft.plans import store
from squadcraft.sources import reference_sql as rs
from squadcraft.sources.landed import SCHEMAS

KEY = ["player_id", "fixture_id"]
UPSERT_COLUMNS = HISTORY_COLUMNS + ["source_fetched_at"]
MARK_FILE = "_LATEST_LANDING"


def landing_entries(summaries: DataFrame) -> DataFrame:
    """Typed history entries of every landed document, stamped with the document's landing time."""
    raw = explode_entries(summaries, extra=("league_id", "fetched_at"))
    typed = typed_entries(raw, carry=("league_id", "fetched_at"))
    return typed.withColumnRenamed("fetched_at", "source_fetched_at").select(*UPSERT_COLUMNS)


FOLD_FILE = "_FOLDED"


def _deltas(spark: SparkSession, store_dir: str) -> list[str]:
    """Complete deltas that no later compaction has folded in."""
    done = [d for d in store.list_dirs(spark, store_dir)
            if d.startswith("v=") and store.exists(spark, f"{store_dir}/{d}/{MARK_FILE}")]
    folded = set()
    for d in done:
        if store.exists(spark, f"{store_dir}/{d}/{FOLD_FILE}"):
            folded |= set(store.read_text(spark, f"{store_dir}/{d}/{FOLD_FILE}").split())
    return [f"{store_dir}/{d}" for d in done if d not in folded]


def compact(spark: SparkSession, store_dir: str) -> str | None:
    """Fold every live delta into one new version holding the latest row per key.

    The folded deltas stay on disk (nothing is deleted) but are skipped by readers once the
    compacted version is complete; a compaction stopped half-way leaves the old deltas in use.
    """
    live = _deltas(spark, store_dir)
    if len(live) < 2:
        return None
    names = [d.rsplit("/", 1)[1] for d in live]
    mark = applied_until(spark, store_dir)
    path = f"{store_dir}/{store.new_version_name()}"
    current_table(spark, store_dir).write.mode("errorifexists").parquet(path)
    store.touch(spark, f"{path}/{FOLD_FILE}", "\n".join(names))
    store.touch(spark, f"{path}/{MARK_FILE}", "" if mark is None else str(mark))
    return path


def applied_until(spark: SparkSession, store_dir: str) -> int | None:
    """The newest applied landing time (microseconds since the epoch), or None for an empty store."""
    marks = [store.read_text(spark, f"{d}/{MARK_FILE}") for d in _deltas(spark, store_dir)]
    marks = [int(m) for m in marks if m.strip()]
    return max(marks) if marks else None


def current_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """The upserted history: latest row per (player, fixture) over every applied delta."""
    deltas = _deltas(spark, store_dir)
    if not deltas:
        return landing_entries(spark.createDataFrame([], SCHEMAS["summaries"]))
    return latest_per_key(spark.read.parquet(*deltas), KEY, ["source_fetched_at"])


def apply_landing(spark: SparkSession, store_dir: str, summaries: DataFrame, skip_applied: bool = True) -> str:
    """Append one batch of landed summary documents as a delta; returns its path.

    With ``skip_applied`` the very documents (player and landing time) whose entries the store
    already holds are skipped, which saves a restarted run their work. Every other document is
    applied, however old, so the result does not depend on how landings are batched; applying one
    twice changes nothing.
    """
    batch = summaries
    live = _deltas(spark, store_dir) if skip_applied else []
    if live:
        applied = spark.read.parquet(*live).select(
            F.col("player_id").alias("element"), F.col("source_fetched_at").alias("fetched_at")).distinct()
        batch = summaries.join(applied, ["element", "fetched_at"], "left_anti").select(*summaries.columns)
    path = f"{store_dir}/{store.new_version_name()}"
    landing_entries(batch).write.mode("errorifexists").parquet(path)
    newest = spark.read.parquet(path).agg(F.max(F.unix_micros("source_fetched_at"))).first()[0]
    store.touch(spark, f"{path}/{MARK_FILE}", "" if newest is None else str(newest))
    return path


def landing_days(summaries: DataFrame) -> list:
    """Distinct landing dates, oldest first: the batches a daily ingest would have seen."""
    days = summaries.select(F.to_date("fetched_at").alias("d")).distinct().orderBy("d")
    return [r["d"] for r in days.collect()]


# --- reference SQL (DuckDB) -------------------------------------------------------------------

UPSERT_HISTORY_LANDINGS_SQL = f"""
WITH lat_su AS (SELECT * FROM summaries),
     raw_ent AS (SELECT DISTINCT doc_league, fetched_at, e.* FROM
                 (SELECT league_id AS doc_league, fetched_at, unnest(history) AS e FROM lat_su)),
     {rs.HIST.replace("doc_league AS league_id FROM raw_ent", "doc_league AS league_id, fetched_at AS source_fetched_at FROM raw_ent")}
SELECT * FROM hist QUALIFY row_number() OVER (PARTITION BY player_id, fixture_id ORDER BY source_fetched_at DESC) = 1
"""
