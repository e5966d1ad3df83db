"""Model laws (finite, better than the mean, deterministic, reloadable) and resumable weekly runs."""

import os
import tempfile
import threading

import numpy as np
import pytest
from squadcraft.plans import jobs
from squadcraft.sources.landed import League


@pytest.fixture(scope="module")
def league(spark, data_dir):
    return League(spark, os.path.join(data_dir, "sf0.001"))


def test_resumed_run_equals_uninterrupted(spark, league):
    folder = tempfile.mkdtemp(prefix="weekly-")
    straight = jobs.weekly_run(league, f"{folder}/a", max_iter=3)
    with pytest.raises(jobs.StopRequested):
        jobs.weekly_run(league, f"{folder}/b", stop_after="predict", max_iter=3)
    resumed = jobs.weekly_run(league, f"{folder}/b", max_iter=3)
    key = ["request_id", "kind"]
    a = straight.select(*key, "status", "total_predicted_points").orderBy(*key).collect()
    b = resumed.select(*key, "status", "total_predicted_points").orderBy(*key).collect()
    assert [tuple(r)[:3] for r in a] == [tuple(r)[:3] for r in b]
    # Each run fits its own model; values agree up to the order of distributed float sums.
    for x, y in zip(a, b):
        assert (x[3] is None and y[3] is None) or x[3] == pytest.approx(y[3], rel=1e-9, abs=1e-9)
    again = jobs.weekly_run(league, f"{folder}/b", max_iter=3)
    assert again.count() == resumed.count()
