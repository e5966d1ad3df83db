"""Landings in any batching, late or repeated, lead to the same tables."""

import tempfile

import numpy as np
from pyspark.sql import functions as F
from squadcraft.operators.calendar import fixture_ticker
from squadcraft.plans import history_store
from squadcraft.sources.landed import League
from squadcraft.streaming import jobs as streams


def landed(spark, data_dir):
    return League(spark, f"{data_dir}/sf0.001").summaries


def rows_of(table):
    return sorted(tuple(r) for r in table.select("player_id", "fixture_id", "total_points", "source_fetched_at").collect())


def applied(spark, batches):
    folder = tempfile.mkdtemp(prefix="landings-")
    for batch in batches:
        history_store.apply_landing(spark, folder, batch)
    return rows_of(history_store.current_table(spark, folder))


def test_history_does_not_depend_on_batching(spark, data_dir):
    docs = landed(spark, data_dir)
    middle = docs.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    whole = applied(spark, [docs])
    assert applied(spark, [docs.where("element % 2 = 0"), docs.where("element % 2 = 1")]) == whole
    assert applied(spark, [docs.where(F.col("fetched_at") >= middle), docs.where(F.col("fetched_at") < middle), docs]) == whole


def test_stream_takes_new_and_late_landings(spark, data_dir):
    docs, run = landed(spark, data_dir), tempfile.mkdtemp(prefix="stream-")
    newest = docs.agg(F.max("fetched_at")).first()[0]
    args = (spark, f"{run}/landing", f"{run}/sink", f"{run}/offsets")
    docs.where(F.col("fetched_at") == newest).write.parquet(f"{run}/landing")
    streams.history_upserts(*args)
    docs.where(F.col("fetched_at") < newest).write.mode("append").parquet(f"{run}/landing")
    assert rows_of(streams.history_upserts(*args, files_per_batch=2)) == applied(spark, [docs])


def test_streamed_form_follows_late_and_corrected_matches(spark, data_dir):
    docs, run = landed(spark, data_dir), tempfile.mkdtemp(prefix="stream-")
    newest = docs.agg(F.max("fetched_at")).first()[0]
    args = (spark, f"{run}/landing", f"{run}/sink", f"{run}/offsets")
    for batch in (docs.where("element % 3 = 0"), docs.where((F.col("fetched_at") == newest) & F.expr("element % 3 != 0")), docs):
        batch.write.mode("append").parquet(f"{run}/landing")
        found = streams.player_forms(*args)
    whole = tempfile.mkdtemp(prefix="stream-")
    want = streams.player_forms(spark, f"{data_dir}/sf0.001/summaries.parquet*", f"{whole}/sink", f"{whole}/offsets")
    a, b = (t.toPandas().sort_values(["player_id", "fixture_id"]).reset_index(drop=True) for t in (found, want))
    assert len(a) > 0 and np.allclose(a.astype(float), b[a.columns].astype(float), equal_nan=True)


def test_ticker_ends_with_the_season(spark):
    clubs = spark.createDataFrame([(1, 1), (2, 1)], "id long, league_id long")
    match = (7, 1, 37, False, 1, 2, 3, 4)
    games = spark.createDataFrame([match, (8, 1, 38, False, 2, 1, 2, 5)], "id long, league_id long, event long, finished boolean, "
                                  "team_h long, team_a long, team_h_difficulty long, team_a_difficulty long")
    for row in fixture_ticker(clubs, games).collect():
        assert (row["from_gameweek"], row["to_gameweek"], row["n_fixtures"], row["n_blank"]) == (37, 38, 2, 0)
