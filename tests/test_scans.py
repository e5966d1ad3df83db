"""Queries read only the match fields that they use."""

import os
import re

import pytest

from squadcraft.plans import catalog


def match_fields(spark, query, root):
    """The fields of the history entries that the query's scans read."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = query(spark, root)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = re.findall(r"ReadSchema: \S*history:array<struct<([^>]*)>>", plan)
    assert scans
    return {field.split(":")[0] for scan in scans for field in scan.split(",")}


@pytest.mark.parametrize("query,fields", [
    (catalog.player_pool, {"element", "fixture", "total_points"}),
    (catalog.team_form, {"element", "fixture", "round", "was_home", "expected_goals", "expected_goals_conceded",
                         "goals_scored", "goals_conceded"}),
    (catalog.custom_rolling_form, {"element", "fixture", "round", "minutes", "total_points"}),
], ids=["player_pool", "team_form", "custom_rolling_form"])
def test_scan_is_pruned(spark, data_dir, query, fields):
    assert match_fields(spark, query, os.path.join(data_dir, "sf0.001")) == fields
