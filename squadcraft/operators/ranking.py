"""Row numbers within large groups without putting a group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sorts each group inside a single task,
which stalls when one group (say, a league holding a third of all players) is huge. Here the rows
are range-partitioned on (g, k) across many tasks and sorted within each; every task numbers its
own rows, and a small table of per-(task, group) counts turns the local numbers into global ones.
The counts table has at most (tasks x groups per task) rows, so it stays small however large a
group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadcraft.session import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its lower 33 bits


def row_number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str,
                      partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1-based row number within ``group`` under ``order`` (a total order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    keys = [F.col(g) for g in group]
    placed = (
        df.repartitionByRange(n, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_rid", _POS_BITS))
        .withColumn("_pos", F.col("_rid") - F.shiftleft(F.col("_part"), _POS_BITS))
        .checkpoint()
    )
    counts = placed.groupBy(*group, "_part").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_part", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.join(offsets, [*group, "_part"])
    return numbered.select(
        *df.columns, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias(name))
