"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadcraft.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared checkpoint storage and read it back.

    Later jobs then start from files every executor can reach: a lost executor costs the tasks it
    was running, not the work before them.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str) -> Column:
    """The text of a column; null counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def hashed_share(rows: DataFrame, column: str, most: int) -> DataFrame:
    """About ``most`` rows of a table, or all of a smaller one, chosen by a hash of a column.

    Whoever needs an exact bound can then sort the few rows that are left.
    """
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(column), F.lit(1 << 30)) < F.lit(round(share * (1 << 30)))) if share < 1 else rows


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of one piece stay near ``most_bytes``.

    A single longer text is a piece of its own; no text is cut.
    """
    for batch in batches:
        size = max(1, batch.column(column).nbytes)
        rows = max(1, batch.num_rows * most_bytes // size)
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
