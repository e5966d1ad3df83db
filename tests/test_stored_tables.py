"""Stored tables: repeated ingests replace each other, and refreshes find whatever has landed since."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from squadcraft.operators.features import feature_table
from squadcraft.plans import jobs, store
from squadcraft.sources.landed import League


@pytest.fixture(scope="module")
def league(spark, data_dir):
    return League(spark, os.path.join(data_dir, "sf0.001"))


def rounded(table):
    doubles = [c for c, kind in table.dtypes if kind == "double"]
    return table.withColumns({c: F.round(c, 6) for c in doubles})


def test_second_ingest_replaces_the_first(spark, league):
    folder = tempfile.mkdtemp(prefix="ingest-")
    whole = jobs.run_ingest(league, folder).count()
    fewer = tempfile.mkdtemp(prefix="landed-")
    for name in jobs.INGESTED:
        table = league.table(name)
        table.where("element % 2 = 0" if name == "summaries" else "true").write.parquet(f"{fewer}/{name}.parquet")
    jobs.run_ingest(League(spark, fewer), folder)
    assert 0 < store.read_current(spark, f"{folder}/dataset").count() < whole


def test_resumed_run_keeps_to_its_landings(spark, league):
    folder, live = tempfile.mkdtemp(prefix="weekly-"), tempfile.mkdtemp(prefix="landed-")
    with pytest.raises(jobs.StopRequested):
        jobs.weekly_run(league, folder, stop_after="ingest")
    # Nothing is left in the live tables, so everything must come from what the first run stored.
    for name in (*jobs.INGESTED, "picks", "scenarios"):
        league.table(name).limit(0).write.parquet(f"{live}/{name}.parquet")
    assert jobs.weekly_run(League(spark, live), folder, max_iter=1).count() > 0
