"""Roster tables of recommended squads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadcraft.operators.managers import position_label


def roster_table(outcome: DataFrame, pool_rows: DataFrame) -> DataFrame:
    """One row per recommended player: starters then bench, each by position, with tags.

    ``outcome`` holds one solved request per row (squad, XI, captain, vice and totals);
    ``pool_rows`` the request's pool rows, which supply names, prices and points.
    """
    solved = outcome.where(F.col("status") == "optimal")
    picked = solved.select(
        "request_id", "xi_ids", "captain_id", "vice_captain_id", "total_predicted_points", "transfers_made",
        "hit_cost", F.explode("squad_ids").alias("player_id"))
    info = pool_rows.select("request_id", "player_id", "player_name", "predicted_points", "cost", "element_type")
    rows = picked.join(info, ["request_id", "player_id"], "left")
    starter = F.array_contains("xi_ids", F.col("player_id"))
    tag = (
        F.when(F.col("player_id") == F.col("captain_id"), F.lit("(C)"))
        .when(F.col("player_id") == F.col("vice_captain_id"), F.lit("(V)"))
    )
    order = Window.partitionBy("request_id").orderBy(
        (~starter).cast("int"), "element_type", F.desc("predicted_points"), "player_id")
    return rows.select(
        "request_id",
        F.row_number().over(order).cast("bigint").alias("display_order"),
        F.when(starter, F.lit("starting_xi")).otherwise(F.lit("bench")).alias("section"),
        "player_id", position_label(F.col("element_type")).alias("position_label"), "player_name",
        "cost", (F.col("cost") / 10.0).alias("price"), "predicted_points",
        F.concat_ws(" ", tag, F.when(~starter, F.lit("[bench]"))).alias("tags"),
        "total_predicted_points", "transfers_made", "hit_cost",
    )
