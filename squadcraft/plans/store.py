"""Stored tables: versioned Parquet folders and step markers, without deleting anything.

A stored table is a folder of versions (``v=<sortable id>``); a version counts once its Spark
``_SUCCESS`` file exists, and readers take the newest complete one. Replacing a table means
writing a new version, so a stopped or repeated job never leaves a half-written current table
and nothing written earlier is removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from squadcraft.session import new_run_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def new_version_name() -> str:
    return f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table and return its path."""
    path = f"{table_dir}/{new_version_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete version, or None."""
    for name in reversed(list_dirs(spark, table_dir)):
        if name.startswith("v=") and exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            return f"{table_dir}/{name}"
    return None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    return spark.read.parquet(path)


def read_all(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of all complete versions, for a table that every version adds to."""
    names = [n for n in list_dirs(spark, table_dir) if n.startswith("v=") and exists(spark, f"{table_dir}/{n}/_SUCCESS")]
    if not names:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    return spark.read.parquet(*[f"{table_dir}/{n}" for n in names])


def keep(df: DataFrame) -> DataFrame:
    """The rows stored once in a folder of their own, for a result that several steps read.

    Stored columns are compressed and read singly, unlike those of a checkpoint, which also computes its rows twice.
    """
    path = new_run_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
