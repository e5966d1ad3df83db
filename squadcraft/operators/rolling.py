"""Grouped rolling means over gameweek numbers.

The frame is a RANGE over the gameweek value, not a count of rows: a five-gameweek window at
gameweek g holds every row of the group with gameweek in g-4..g, so gaps shrink it and both
matches of a double gameweek fall in it. Means skip nulls and an all-null frame gives null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Player match stats rolled into form features, in feature order.
PLAYER_STATS = [
    "total_points", "bps", "influence", "creativity", "threat", "expected_goal_involvements",
    "expected_goals_conceded", "goals_scored", "assists", "clean_sheets", "goals_conceded",
    "own_goals", "penalties_saved", "penalties_missed", "yellow_cards", "red_cards",
]
# Club stats rolled into club form features, in feature order.
TEAM_STATS = ["expected_goals", "expected_goals_conceded", "goals_scored", "goals_conceded"]

# Rows that one task sorts at most, unless a single group has more.
ROWS_PER_TASK = 100_000


def window_tasks(spark: SparkSession, rows: int) -> int:
    """Into how many tasks to deal ``rows`` for windows, so that a task's memory doesn't grow with the table."""
    return max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_TASK + 1)


def rolling_name(stat: str, period: int, suffix: str = "") -> str:
    """Feature name of a rolling mean; an empty suffix leaves the trailing underscore."""
    return f"{stat}_rolling_previous_{period}i_{suffix}"


def rolling_means(groups: Sequence[str], period: int, stats: Sequence[str], suffix: str = "",
                  include_current: bool = True, name=None) -> list[Column]:
    """Rolling-mean columns, all sharing one window (one sort per group key).

    With ``include_current`` the frame is gameweeks g-(period-1)..g; without it the frame is
    the ``period`` gameweeks before g, which leaves the match itself (and the other match of a
    double gameweek) out, so the features never contain the label.
    """
    w = Window.partitionBy(*groups).orderBy("gameweek")
    w = w.rangeBetween(-(period - 1), 0) if include_current else w.rangeBetween(-period, -1)
    namer = name or (lambda s: rolling_name(s, period, suffix))
    return [F.avg(F.col(s).cast("double")).over(w).alias(namer(s)) for s in stats]


def rolling_form(df: DataFrame, groups: Sequence[str], period: int, stats: Sequence[str], suffix: str = "",
                 keep: Sequence[str] = (), include_current: bool = True, name=None) -> DataFrame:
    """Generic grouped rolling mean: one output row per input row.

    Output columns: ``keep`` (identifying columns), then one mean per stat. Each group is sorted in
    one task, so groups must be small by nature, like one player's or one club's matches.
    """
    return df.select(*keep, *rolling_means(groups, period, stats, suffix, include_current, name))
