"""Streaming "latest landing wins" tables.

The stream keeps no state. Each micro-batch is reduced to its latest row per key (by ``fetched_at``,
or event then ``fetched_at``) and appended under ``<sink>/batch=<id>`` once; a batch with a complete
output is skipped when replayed after a restart. The table is the latest row per key over those
outputs, so late and repeated landings are harmless. The checkpoint folder holds the offsets, so a
restarted query neither loses nor repeats landings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadcraft.operators.snapshots import latest_per_key
from squadcraft.plans import store


def run_latest(stream: DataFrame, keys: Sequence[str], order: Sequence[str], sink_dir: str,
               checkpoint_dir: str, derive: Callable[[DataFrame], DataFrame] | None = None, derived_dir: str = "") -> None:
    """Append everything newly landed, reduced to the latest row per key in each micro-batch, then stop.

    ``derive`` may compute further rows from what a micro-batch appended, for example those of a table that
    depends on it; they are appended under ``derived_dir`` with the number of their ``batch``.
    """
    spark = stream.sparkSession

    def append(rows: Callable[[], DataFrame], folder: str, batch_id: int) -> DataFrame:
        target = f"{folder}/batch={batch_id:012d}"
        if (done := _complete_attempt(spark, target)) is None:
            done = f"{target}/{store.new_version_name()}"
            rows().write.mode("errorifexists").parquet(done)
        return spark.read.parquet(done)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        appended = append(lambda: latest_per_key(batch, list(keys), list(order)), sink_dir, batch_id)
        if derive:
            append(lambda: derive(appended).withColumn("batch", F.lit(batch_id).cast("long")), derived_dir, batch_id)

    query = (
        stream.writeStream.outputMode("append").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_latest(spark: SparkSession, sink_dir: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The table: latest row per key over all micro-batch outputs."""
    parts = [_complete_attempt(spark, f"{sink_dir}/{d}") for d in store.list_dirs(spark, sink_dir)
             if d.startswith("batch=")]
    return latest_per_key(spark.read.parquet(*[p for p in parts if p]), list(keys), list(order))


def _complete_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    """The first complete write of one micro-batch (a replayed batch is written at most once)."""
    for name in store.list_dirs(spark, batch_dir):
        if store.exists(spark, f"{batch_dir}/{name}/_SUCCESS"):
            return f"{batch_dir}/{name}"
    return None
