"""Text parsing and rolling-window semantics on small rows built here (odd rows included)."""

from pyspark.sql import functions as F

from squadcraft.functions.text import decimal_or_null, id_tokens, is_decimal_text, tokens_as_ids
from squadcraft.operators.rolling import rolling_form


def test_decimal_text(spark):
    rows = [(" 0.12",), ("n/a",), ("",), (None,), ("3",), ("1e5",), ("\t2.5 ",), ("-.5",)]
    df = spark.createDataFrame(rows, "t STRING").select(
        decimal_or_null(F.col("t")).alias("v"), is_decimal_text(F.col("t")).alias("ok"))
    got = [(r.v, r.ok) for r in df.collect()]
    assert got == [(0.12, True), (None, False), (None, False), (None, False), (3.0, True), (None, False),
                   (2.5, True), (-0.5, True)]


def test_tokens(spark):
    df = spark.createDataFrame([("  ",), ("1 2",)], "s STRING").select(tokens_as_ids(id_tokens(F.col("s"))).alias("i"))
    assert [r.i for r in df.collect()] == [[], [1, 2]]


def test_rolling_two_gameweeks(spark):
    df = spark.createDataFrame([(1, g, p) for g, p in zip([1, 2, 3, 4], [4, 0, 8, 2])],
                               "player_id BIGINT, gameweek BIGINT, total_points BIGINT")
    out = rolling_form(df, ["player_id"], 2, ["total_points"], keep=["gameweek"]).orderBy("gameweek")
    assert [r[1] for r in out.collect()] == [4.0, 2.0, 4.0, 5.0]
    assert out.columns[1] == "total_points_rolling_previous_2i_"


def test_rolling_gaps_doubles_and_nulls(spark):
    # gameweek 2 is blank, gameweek 3 is a double, one stat is null
    rows = [(1, 1, 6.0), (1, 3, 2.0), (1, 3, 4.0), (1, 4, None), (1, 7, 1.0)]
    df = spark.createDataFrame(rows, "player_id BIGINT, gameweek BIGINT, x DOUBLE")
    out = rolling_form(df, ["player_id"], 3, ["x"], keep=["gameweek", "x"]).orderBy("gameweek", "x")
    got = [r[2] for r in out.collect()]
    assert got == [6.0, 4.0, 4.0, 3.0, 1.0]
    lag = rolling_form(df, ["player_id"], 3, ["x"], keep=["gameweek"], include_current=False).orderBy("gameweek")
    assert [r[1] for r in lag.collect()] == [None, 6.0, 6.0, 4.0, None]
