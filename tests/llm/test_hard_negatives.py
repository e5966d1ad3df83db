"""Hard negatives against a full comparison, odd rows included."""

import numpy as np
import pytest

from squadcraft.llm.hard_negatives import clusters, mine_hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, id string, rank string"


def brute_force(rows, every, positives=5, negatives=3):
    """Plain loops over all pairs of sound rows."""
    sound = {i: (np.floor(256 * np.array(v, float)), label) for i, v, label in rows
             if i is not None and label is not None and v is not None and all(c is not None and np.isfinite(c) for c in v)}
    out = []
    for a, (x, label) in sound.items():
        if a % every:
            continue
        scored = sorted((-int(x @ y), i) for i, (y, _) in sound.items() if i != a)
        for positive, p in [(-s, i) for s, i in scored if sound[i][1] == label][:positives]:
            fitting = [(i, -s) for s, i in scored if sound[i][1] != label and 50 * positive <= -100 * s <= 95 * positive]
            out += [(a, p, rank, i, positive, s) for rank, (i, s) in enumerate(fitting[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, every, **options):
    table = spark.createDataFrame([(*r, "x", None) for r in rows], ROWS)
    return sorted(tuple(r) for r in mine_hard_negatives(table, lambda key: key % every == 0, **options).collect())


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around a few centres, with coarse values so that scores tie, and unusable ones."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    x = np.round(centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 8)) * 0.4, 1).astype(np.float32)
    odd = [(901, None, 1), (910, [float("nan")] * 8, 1), (920, [None] * 8, 1), (930, x[0].tolist(), None), (None, x[0].tolist(), 1),
           (940, [0.0] * 8, 2), (950, [float("inf")] * 8, 2), (960, x[0].tolist(), 0), (970, x[0].tolist(), 1)]
    return [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(x)] + odd


def test_equals_full_comparison(spark, rows):
    want = brute_force(rows, 10)
    assert len(want) > 500
    assert mined(spark, rows, 10) == want
    assert mined(spark, rows, 10, most_anchors=30) == want


def test_one_label_few_rows_and_none(spark, rows):
    assert mined(spark, [(i, v, 1) for i, v, _ in rows], 50) == []
    assert mined(spark, rows[:6], 1) == brute_force(rows[:6], 1)
    assert mined(spark, [], 1) == []


def test_repeated_keys_and_unequal_lengths(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0], 1), (2, [0.75, 9.0], 2), (2, [0.75, 9.0], 2), (3, [0.75], 3)]
    assert mined(spark, rows, 10) == [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 3, 65536, 49152)]


def test_clusters_cover_their_members():
    x = np.random.default_rng(1).normal(size=(500, 6))
    x[3] = 0
    groups = clusters(x)
    assert sorted(i for rows, _, _ in groups for i in rows) == list(range(500))
    unit = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
    assert all(np.arccos(np.clip(unit[rows] @ centre, -1, 1)).max() <= widest + 1e-12 for rows, centre, widest in groups)
