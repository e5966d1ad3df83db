"""Season replays and the time split of the backtest: right values, and no look into the future."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from squadcraft.operators.dataset import build_dataset
from squadcraft.plans import jobs
from squadcraft.sources.landed import League


@pytest.fixture(scope="module")
def league(spark, data_dir):
    return League(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def dataset(league):
    matches = build_dataset(league.elements, league.summaries, league.teams, league.fixtures).cache()
    yield matches
    matches.unpersist()


def plain_pool(matches: pd.DataFrame, fixtures: pd.DataFrame, gameweek: int) -> pd.DataFrame:
    """Every player's forecast and price as known before a gameweek, from loops over its matches."""
    sides = pd.concat([fixtures[["event", "team_h"]].set_axis(["event", "club"], axis=1), fixtures[["event", "team_a"]].set_axis(["event", "club"], axis=1)])
    near = sides[sides.event.between(gameweek, gameweek + 4)]
    weight = (0.9 ** (near.event - gameweek)).groupby(near.club).sum()
    rows = []
    for player, own in matches.groupby("player_id"):
        earlier = own[own.gameweek < gameweek].sort_values(["gameweek", "fixture_id"])
        if len(earlier) and own.team_id.iloc[0] in weight:
            rows.append((player, earlier.total_points.mean() * weight[own.team_id.iloc[0]], earlier.value.iloc[-1], own.element_type.iloc[0],
                         own.team_id.iloc[0], own[own.gameweek == gameweek].total_points.sum()))
    return pd.DataFrame(rows, columns=["id", "points", "cost", "position", "club", "actual"]).set_index("id", drop=False)


def test_forecasts_know_nothing_after_the_cutoff(dataset):
    cutoff = dataset.groupBy("league_id").agg((F.max("gameweek") - 5).alias("cutoff"))
    late = F.col("gameweek") > F.col("cutoff")
    stats = ["goals_scored", "expected_goals", "bps", "value", "goals_conceded"]
    changed = dataset.join(cutoff, "league_id").withColumns({c: F.when(late, F.lit(9)).otherwise(F.col(c)) for c in stats}).drop("cutoff")
    folder = tempfile.mkdtemp(prefix="backtest-")
    first = jobs.run_backtest(dataset, f"{folder}/a", max_iter=3)
    second = jobs.run_backtest(changed, f"{folder}/b", max_iter=3)
    key = ["player_id", "fixture_id"]
    a, b = (d.toPandas().sort_values(key).reset_index(drop=True) for d in (first, second))
    assert len(a) == dataset.join(cutoff, "league_id").where(late).count() and np.isfinite(a.predicted_points).all()
    assert np.allclose(a.predicted_points, b.predicted_points, rtol=0, atol=1e-9) and a.baseline_points.equals(b.baseline_points)
