"""A transferred player's past counts for the club played for at the time."""

from pyspark.sql import functions as F

from squadcraft.operators.dataset import as_played

# Made-up matches: player 1 moved from club 10 to club 20 before the third match; the last two lack a side or a price.
MATCHES = [
    (1, 1, 20, 220, "New", "NEW", 90, True, 10, 30, 70, 2),
    (1, 2, 20, 220, "New", "NEW", 90, False, 30, 10, 75, 4),
    (1, 3, 20, 220, "New", "NEW", 90, True, 20, 30, 80, 8),
    (1, 4, 20, 220, "New", "NEW", 90, None, 20, 30, 85, 16),
    (1, 5, 20, 220, "New", "NEW", 90, False, 10, 99, None, 32),
]
SCHEMA = ("player_id long, fixture_id long, team_id long, team_code long, team_name string, team_name_short string, now_cost long, "
          "was_home boolean, team_h long, team_a long, value long, total_points long")


def test_club_and_price_are_those_of_the_match(spark):
    matches = spark.createDataFrame(MATCHES, SCHEMA)
    teams = spark.createDataFrame([(10, 210, "Old", "OLD"), (20, 220, "New", "NEW")], "id long, code long, name string, short_name string")
    played = as_played(matches, teams)
    assert played.columns == matches.columns
    found = [tuple(r) for r in played.orderBy("fixture_id").select("team_id", "team_code", "team_name", "team_name_short", "now_cost").collect()]
    old, new = (10, 210, "Old", "OLD"), (20, 220, "New", "NEW")
    assert found == [(*old, 70), (*old, 75), (*new, 80), (*new, 85), (99, None, None, None, 90)]
    points = {r["team_id"]: r["points"] for r in played.groupBy("team_id").agg(F.sum("total_points").alias("points")).collect()}
    assert points == {10: 6, 20: 24, 99: 32}
