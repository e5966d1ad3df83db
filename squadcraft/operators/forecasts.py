"""Forecasts, planning-horizon discounting and the candidate pool for squad selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadcraft.operators.calendar import _sides, is_upcoming
from squadcraft.operators.dataset import history_rows
from squadcraft.operators.ranking import row_number_within
from squadcraft.operators.snapshots import current_elements
from squadcraft.sources import reference_sql as rs

DEFAULT_HORIZON = 5
DEFAULT_DISCOUNT = 0.9


def stand_in_forecasts(elements: DataFrame, summaries: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Deterministic forecasts: a player's mean points over its history, for each upcoming fixture.

    Lets pool and selection jobs run and be checked without a trained model.
    """
    means = history_rows(summaries, ["total_points"]).groupBy("player_id").agg(
        F.avg(F.col("total_points").cast("double")).alias("predicted_points"))
    players = current_elements(elements, ["web_name", "team"]).select(
        F.col("id").alias("player_id"), F.col("web_name").alias("player_name"), F.col("team").alias("team_id"))
    sides = _sides(is_upcoming(fixtures)).select("fixture_id", "gameweek", "team_id", "was_home", "league_id")
    return (
        players.join(sides, "team_id")
        .join(means, "player_id", "left")
        .select("player_id", "fixture_id", "player_name", "gameweek", "was_home", "league_id", "predicted_points")
    )


def _with_base_gameweek(forecasts: DataFrame) -> DataFrame:
    """Attach each league's first forecast gameweek (the base of every horizon)."""
    base = forecasts.groupBy("league_id").agg(F.min("gameweek").alias("min_gw"))
    return forecasts.join(base, "league_id")


def discounted_forecasts(forecasts: DataFrame, horizon: int = DEFAULT_HORIZON,
                         discount: float = DEFAULT_DISCOUNT) -> DataFrame:
    """Forecasts inside the horizon with their decay weight ``discount^(gameweek - min_gw)``."""
    f = _with_base_gameweek(forecasts).where(F.col("gameweek") <= F.col("min_gw") + F.lit(horizon - 1))
    weight = F.pow(F.lit(float(discount)), (F.col("gameweek") - F.col("min_gw")).cast("double"))
    return f.select(
        "player_id", "fixture_id", "league_id", "gameweek", weight.alias("weight"),
        (F.col("predicted_points") * weight).alias("discounted_points"),
    )


def pools(forecasts: DataFrame, elements: DataFrame, specs: DataFrame) -> DataFrame:
    """Candidate pools for many (horizon, discount) settings in one pass.

    ``specs`` holds one row per (league_id, horizon, discount) setting, plus any other columns
    that name the setting. The result has one row per (setting, player) with the
    discounted points over the horizon (null forecasts count 0), price, position and club.
    Forecasts are joined to the handful of settings, so the work grows with forecasts, and the
    per-player sum is a map-side-combined aggregate.
    """
    spec_cols = [c for c in specs.columns if c != "league_id"]
    f = _with_base_gameweek(forecasts).join(specs, "league_id")
    f = f.where(F.col("gameweek") <= F.col("min_gw") + F.col("horizon") - 1)
    weight = F.pow(F.col("discount"), (F.col("gameweek") - F.col("min_gw")).cast("double"))
    points = f.groupBy("league_id", *spec_cols, "player_id").agg(
        F.sum(F.coalesce(F.col("predicted_points"), F.lit(0.0)) * weight).alias("predicted_points"))
    info = current_elements(elements, ["web_name", "now_cost", "element_type", "team"]).select(
        F.col("id").alias("player_id"), F.col("web_name").alias("player_name"),
        F.col("now_cost").alias("cost"), "element_type", F.col("team").alias("team_id"))
    return points.join(info, "player_id").select(
        "league_id", *spec_cols, "player_id", "player_name", "predicted_points", "cost", "element_type", "team_id")


def player_pool(forecasts: DataFrame, elements: DataFrame, horizon: int = DEFAULT_HORIZON,
                discount: float = DEFAULT_DISCOUNT) -> DataFrame:
    """The candidate pool for one planning horizon, one row per player."""
    f = forecasts.withColumns({"horizon": F.lit(int(horizon)).cast("bigint"),
                               "discount": F.lit(float(discount))})
    specs = f.select("league_id", "horizon", "discount").distinct()
    return pools(f.drop("horizon", "discount"), elements, specs).drop("horizon", "discount")


def pool_rankings(pool: DataFrame) -> DataFrame:
    """Rank each league's pool by points, ties to the smaller player id, overall and per position.

    Points are compared at nine decimals so that equal forecasts summed in a different order
    still tie and fall back to the player id. The numbering is range-partitioned, so a league
    holding a large share of all players is ranked by many tasks.
    """
    order = [F.desc(F.round("predicted_points", 9)), F.asc("player_id")]
    base = pool.select("league_id", "element_type", "player_id", "predicted_points")
    ranked = row_number_within(base, ["league_id"], order, "pool_rank")
    ranked = row_number_within(ranked, ["league_id", "element_type"], order, "position_rank")
    return ranked.select("league_id", "player_id", "predicted_points", "pool_rank", "position_rank")


# --- reference SQL (DuckDB) -------------------------------------------------------------------

STAND_IN_FORECASTS_SQL = f"""
WITH {rs.FORECAST_CTES}
SELECT player_id, fixture_id, player_name, gameweek, was_home, league_id, predicted_points FROM fc
"""

DISCOUNTED_FORECASTS_SQL = f"""
WITH {rs.FORECAST_CTES},
     b AS (SELECT league_id, min(gameweek) AS min_gw FROM fc GROUP BY league_id)
SELECT f.player_id, f.fixture_id, f.league_id, f.gameweek, pow(0.9, f.gameweek - b.min_gw) AS weight,
       f.predicted_points * pow(0.9, f.gameweek - b.min_gw) AS discounted_points
FROM fc f JOIN b ON b.league_id = f.league_id WHERE f.gameweek <= b.min_gw + 4
"""

PLAYER_POOL_SQL = f"""
WITH {rs.FORECAST_CTES}, {rs.POOL}
SELECT league_id, player_id, player_name, predicted_points, cost, element_type, team_id FROM pool
"""

POOL_RANKINGS_SQL = f"""
WITH {rs.FORECAST_CTES}, {rs.POOL}
SELECT league_id, player_id, predicted_points,
       row_number() OVER (PARTITION BY league_id ORDER BY round(predicted_points, 9) DESC, player_id) AS pool_rank,
       row_number() OVER (PARTITION BY league_id, element_type ORDER BY round(predicted_points, 9) DESC, player_id)
         AS position_rank
FROM pool
"""
