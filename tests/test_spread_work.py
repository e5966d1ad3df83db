"""Steps that must stay small as leagues grow: stored rows, joins with club form, and ownership counts."""

import os

import pytest
from pyspark.sql import functions as F

from squadcraft.operators.features import FEATURE_INPUTS, feature_table
from squadcraft.operators.dataset import build_dataset
from squadcraft.operators import rolling
from squadcraft.plans import catalog, store
from squadcraft.sources.landed import League


def test_kept_rows_are_stored_compressed(spark):
    rows = spark.range(200_000).select("id", (F.col("id") % 7).alias("gameweek"), F.lit(None).cast("double").alias("price"))
    kept = store.keep(rows)
    assert kept.schema.simpleString() == rows.schema.simpleString() and kept.exceptAll(rows).isEmpty() and kept.count() == 200_000
    assert sum(os.path.getsize(f.removeprefix("file://")) for f in kept.inputFiles()) < 200_000 * 3 * 8 / 2


def test_a_match_meets_its_opponent_in_one_join(spark, data_dir):
    league = League(spark, os.path.join(data_dir, "sf0.001"))
    matches = store.keep(build_dataset(league.elements, league.summaries, league.teams, league.fixtures, FEATURE_INPUTS))
    plan = feature_table(matches)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line and "(opponent_team#" in line]
    assert len(joins) == 1


def test_matches_do_not_move_for_their_club(spark, data_dir):
    league = League(spark, os.path.join(data_dir, "sf0.001"))
    plan = build_dataset(league.elements, league.summaries, league.teams, league.fixtures)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    start = next(i for i, line in enumerate(plan) if "Join Inner" in line and "team_code#" in line)
    end = next((i for i in range(start + 1, len(plan)) if depth[i] <= depth[start]), len(plan))
    assert not any("history#" in line for line in plan[start:end])


@pytest.mark.parametrize("name", ["player_rolling_form", "player_venue_form", "lagged_player_form", "feature_table"])
def test_more_matches_make_more_tasks_not_larger_ones(spark, data_dir, monkeypatch, name):
    monkeypatch.setattr(rolling, "ROWS_PER_TASK", 100)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as with tables too large to be sent to every task
    try:
        found = getattr(catalog, name)(spark, os.path.join(data_dir, "sf0.001"))
        assert found.rdd.getNumPartitions() >= found.count() // 100
    finally:
        spark.conf.set(limit, before)


@pytest.mark.parametrize("name", ["player_rolling_form", "player_venue_form", "lagged_player_form"])
def test_matches_are_not_sorted_for_their_fixture(spark, data_dir, name):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as with tables too large to be sent to every task
    try:
        plan = getattr(catalog, name)(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "ShuffledHashJoin [fixture_id#" in plan and "SortMergeJoin [fixture_id#" not in plan
