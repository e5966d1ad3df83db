"""History upserts: order-free, idempotent, resumable and unchanged by compaction."""

import os
import tempfile

from pyspark.sql import functions as F

from squadcraft.plans import history_store
from squadcraft.sources.landed import League


def table_rows(df):
    return sorted(tuple(r) for r in df.select("player_id", "fixture_id", "total_points", "source_fetched_at").collect())


def test_order_replay_and_compaction(spark, data_dir):
    summaries = League(spark, os.path.join(data_dir, "sf0.001")).summaries
    days = history_store.landing_days(summaries)
    day = F.to_date("fetched_at")
    forward = tempfile.mkdtemp(prefix="hist-a-")
    backward = tempfile.mkdtemp(prefix="hist-b-")
    for d in days:
        history_store.apply_landing(spark, forward, summaries.where(day == F.lit(d)))
    # newest landing first, and every landing applied twice without the resume filter
    for d in reversed(days):
        history_store.apply_landing(spark, backward, summaries.where(day == F.lit(d)), skip_applied=False)
        history_store.apply_landing(spark, backward, summaries.where(day == F.lit(d)), skip_applied=False)
    a = table_rows(history_store.current_table(spark, forward))
    b = table_rows(history_store.current_table(spark, backward))
    assert a == b and len(a) > 0
    history_store.compact(spark, backward)
    assert table_rows(history_store.current_table(spark, backward)) == a
    # a resumed run re-reading all landings adds nothing new
    history_store.apply_landing(spark, forward, summaries)
    assert table_rows(history_store.current_table(spark, forward)) == a
