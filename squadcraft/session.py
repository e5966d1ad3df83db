"""Spark session helpers and the shared storage folder used for stored tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "squadcraft", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session tuned for this library's jobs.

    AQE stays on so Spark coalesces small shuffles, splits skewed join partitions and
    switches a join to broadcast only once it has measured the smaller side.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor can reach. When it is
    unset and the session runs in local mode, a private folder is created and registered,
    so that local runs and tests work without configuration.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a shared folder before running stored jobs")
        root = tempfile.mkdtemp(prefix="squadcraft-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/squadcraft/{job}/run-{uuid.uuid4().hex[:12]}"


def table_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder of the tables that ``job`` keeps for ``source``: the same one in every run."""
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/squadcraft/{job}/{name}"
