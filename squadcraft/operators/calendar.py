"""Fixture-list, club-list and calendar operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadcraft.operators.snapshots import current_elements, latest_bootstrap
from squadcraft.sources import reference_sql as rs

SEASON_GAMEWEEKS = 38


def normalize_fixtures(fixtures: DataFrame) -> DataFrame:
    """Rename fixture ids; unscheduled matches (null gameweek) stay."""
    return fixtures.select(
        F.col("id").alias("fixture_id"),
        F.col("event").alias("gameweek"),
        "finished", "team_h", "team_a", "team_h_difficulty", "team_a_difficulty",
        "team_h_score", "team_a_score", "kickoff_time", "league_id",
    )


def normalize_teams(teams: DataFrame) -> DataFrame:
    """Club list as id, code and names; id and code are different keys for one club."""
    return teams.select(
        F.col("id").alias("team_id"),
        F.col("code").alias("team_code"),
        F.col("name").alias("team_name"),
        F.col("short_name").alias("team_name_short"),
        "league_id",
    )


def is_upcoming(fixtures: DataFrame) -> DataFrame:
    return fixtures.where(~F.col("finished") & F.col("event").isNotNull())


def upcoming_fixtures(fixtures: DataFrame) -> DataFrame:
    """Fixtures still to be played that have a gameweek."""
    return is_upcoming(fixtures).select(
        F.col("id").alias("fixture_id"),
        F.col("event").alias("gameweek"),
        "team_h", "team_a", "team_h_difficulty", "team_a_difficulty", "league_id",
    )


def _sides(fixtures: DataFrame) -> DataFrame:
    """Each fixture as a home row and an away row in one scan (no union, no second read)."""
    home = F.struct(
        F.col("team_h").alias("team_id"), F.col("team_a").alias("opponent_team"),
        F.lit(True).alias("was_home"), F.col("team_h_difficulty").alias("fixture_difficulty"),
    )
    away = F.struct(
        F.col("team_a").alias("team_id"), F.col("team_h").alias("opponent_team"),
        F.lit(False).alias("was_home"), F.col("team_a_difficulty").alias("fixture_difficulty"),
    )
    return fixtures.select(
        F.col("id").alias("fixture_id"), F.col("event").alias("gameweek"), "league_id",
        F.inline(F.array(home, away)),
    )


def fixture_sides(fixtures: DataFrame) -> DataFrame:
    """Upcoming fixtures unpivoted to one row per side, with the difficulty that side faces."""
    return _sides(is_upcoming(fixtures)).select(
        "fixture_id", "was_home", "gameweek", "team_id", "opponent_team", "fixture_difficulty", "league_id",
    )


def upcoming_player_fixtures(elements: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Current players expanded to their club's upcoming fixtures (doubles give two rows)."""
    players = current_elements(elements, ["team"]).select(F.col("id").alias("player_id"), F.col("team").alias("team_id"))
    sides = _sides(is_upcoming(fixtures)).select("fixture_id", "gameweek", "team_id", "was_home", "opponent_team", "league_id")
    return players.join(sides, "team_id").select(
        "player_id", "fixture_id", "gameweek", "team_id", "was_home", "opponent_team", "league_id",
    )


def blank_double_gameweeks(teams: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Club gameweeks (1-38) with no scheduled match ('blank') or several ('double')."""
    counts = (
        _sides(fixtures.where(F.col("event").isNotNull()))
        .groupBy("team_id", "gameweek").agg(F.count("*").alias("n"))
    )
    weeks = teams.select(
        F.col("id").alias("team_id"), "league_id",
        F.explode(F.sequence(F.lit(1), F.lit(SEASON_GAMEWEEKS)).cast("array<bigint>")).alias("gameweek"),
    )
    out = weeks.join(counts, ["team_id", "gameweek"], "left").select(
        "team_id", "gameweek", "league_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_fixtures"),
    )
    return out.where(F.col("n_fixtures") != 1).withColumn(
        "kind", F.when(F.col("n_fixtures") == 0, F.lit("blank")).otherwise(F.lit("double"))
    )


def next_gameweek(fixtures: DataFrame) -> DataFrame:
    """The first gameweek still to come in each league with upcoming fixtures."""
    return is_upcoming(fixtures).groupBy("league_id").agg(F.min("event").alias("next_gameweek"))


def current_gameweek(bootstrap: DataFrame) -> DataFrame:
    """Current and next gameweek, with the next deadline, from each league's latest calendar."""
    latest = latest_bootstrap(bootstrap)
    current = F.filter("events", lambda e: F.coalesce(e["is_current"], F.lit(False)))
    upcoming = F.filter("events", lambda e: F.coalesce(e["is_next"], F.lit(False)))
    return latest.select(
        "league_id",
        F.get(current, 0)["id"].alias("current_gameweek"),
        F.get(upcoming, 0)["id"].alias("next_gameweek"),
        F.get(upcoming, 0)["deadline_time"].alias("next_deadline"),
    )


def flatten_calendar(bootstrap: DataFrame) -> DataFrame:
    """Each league's latest calendar landing as one row per gameweek."""
    latest = latest_bootstrap(bootstrap)
    return latest.select("league_id", F.inline("events")).select(
        "league_id", F.col("id").alias("gameweek"), "name", "deadline_time", "finished", "is_current", "is_next",
    )


def fixture_ticker(teams: DataFrame, fixtures: DataFrame, horizon: int = 5, last_gameweek: int = 38) -> DataFrame:
    """Each club's run of fixtures over the league's next ``horizon`` gameweeks.

    The window starts at the league's next gameweek (its first upcoming gameweek) and spans
    ``horizon`` gameweek numbers, ending with the season's last. Per club: matches scheduled, blank and double gameweeks, and
    the mean difficulty the club faces (null without a match). Planners read it to time
    transfers around easy or busy runs.
    """
    to_gameweek = F.greatest("next_gameweek", F.least(F.col("next_gameweek") + F.lit(horizon - 1), F.lit(last_gameweek)))
    start = next_gameweek(fixtures)
    clubs = teams.select(F.col("id").alias("team_id"), "league_id").join(start, "league_id")
    weeks = clubs.select(
        "team_id", "league_id", "next_gameweek",
        F.explode(F.sequence(F.col("next_gameweek"), to_gameweek)).alias("gameweek"))
    sides = _sides(is_upcoming(fixtures)).select("team_id", "gameweek", "fixture_difficulty")
    per_week = weeks.join(sides, ["team_id", "gameweek"], "left").groupBy(
        "team_id", "league_id", "next_gameweek", "gameweek").agg(
        F.count("fixture_difficulty").alias("n"), F.sum("fixture_difficulty").alias("difficulty"))
    return per_week.groupBy("team_id", "league_id", "next_gameweek").agg(
        F.sum("n").cast("bigint").alias("n_fixtures"),
        F.count_if(F.col("n") == 0).cast("bigint").alias("n_blank"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("n_double"),
        (F.sum("difficulty") / F.sum("n")).alias("mean_difficulty"),
    ).select(F.col("team_id"), "league_id", F.col("next_gameweek").alias("from_gameweek"),
             to_gameweek.alias("to_gameweek"),
             "n_fixtures", "n_blank", "n_double", "mean_difficulty")


# --- reference SQL (DuckDB) stating what the queries above return -------------------------------

UPCOMING_FIXTURES_SQL = """
SELECT id AS fixture_id, event AS gameweek, team_h, team_a, team_h_difficulty, team_a_difficulty, league_id
FROM fixtures WHERE NOT finished AND event IS NOT NULL
"""

FIXTURE_SIDES_SQL = f"""
WITH {rs.UPCOMING}, {rs.SIDES}
SELECT fixture_id, was_home, gameweek, team_id, opponent_team, fixture_difficulty, league_id FROM sides
"""

UPCOMING_PLAYER_FIXTURES_SQL = f"""
WITH {rs.CUR_EL}, {rs.UPCOMING}, {rs.SIDES}
SELECT el.id AS player_id, s.fixture_id, s.gameweek, s.team_id, s.was_home, s.opponent_team, s.league_id
FROM cur_el el JOIN sides s ON s.team_id = el.team
"""

BLANK_DOUBLE_GAMEWEEKS_SQL = """
WITH weeks AS (SELECT t.id AS team_id, t.league_id, g.gameweek FROM teams t,
               (SELECT unnest(range(1, 39)) AS gameweek) g),
     n AS (SELECT team_id, event AS gameweek, count(*) AS n FROM (
             SELECT team_h AS team_id, event FROM fixtures WHERE event IS NOT NULL
             UNION ALL SELECT team_a, event FROM fixtures WHERE event IS NOT NULL) GROUP BY ALL)
SELECT w.team_id, w.gameweek, w.league_id, coalesce(n.n, 0) AS n_fixtures,
       CASE WHEN coalesce(n.n, 0) = 0 THEN 'blank' ELSE 'double' END AS kind
FROM weeks w LEFT JOIN n ON n.team_id = w.team_id AND n.gameweek = w.gameweek
WHERE coalesce(n.n, 0) <> 1
"""

NEXT_GAMEWEEK_SQL = """
SELECT league_id, min(event) AS next_gameweek FROM fixtures WHERE NOT finished AND event IS NOT NULL GROUP BY league_id
"""

CURRENT_GAMEWEEK_SQL = """
WITH lat AS (SELECT * FROM bootstrap QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC) = 1)
SELECT league_id,
       list_filter(events, lambda e: coalesce(e.is_current, false))[1].id AS current_gameweek,
       list_filter(events, lambda e: coalesce(e.is_next, false))[1].id AS next_gameweek,
       list_filter(events, lambda e: coalesce(e.is_next, false))[1].deadline_time AS next_deadline
FROM lat
"""

FLATTEN_CALENDAR_SQL = """
WITH lat AS (SELECT * FROM bootstrap QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC) = 1),
     u AS (SELECT league_id, unnest(events) AS e FROM lat)
SELECT league_id, e.id AS gameweek, e.name, e.deadline_time, e.finished, e.is_current, e.is_next FROM u
"""

NORMALIZE_FIXTURES_SQL = """
SELECT id AS fixture_id, event AS gameweek, finished, team_h, team_a, team_h_difficulty, team_a_difficulty,
       team_h_score, team_a_score, kickoff_time, league_id FROM fixtures
"""

NORMALIZE_TEAMS_SQL = """
SELECT id AS team_id, code AS team_code, name AS team_name, short_name AS team_name_short, league_id FROM teams
"""

FIXTURE_TICKER_SQL = """
WITH upc AS (SELECT * FROM fixtures WHERE NOT finished AND event IS NOT NULL),
     nxt AS (SELECT league_id, min(event) AS g0 FROM upc GROUP BY league_id),
     sides AS (SELECT team_h AS team_id, event AS gameweek, team_h_difficulty AS d FROM upc
               UNION ALL SELECT team_a, event, team_a_difficulty FROM upc),
     weeks AS (SELECT t.id AS team_id, t.league_id, n.g0, unnest(range(n.g0, greatest(n.g0, least(n.g0 + 4, 38)) + 1)) AS gameweek
               FROM teams t JOIN nxt n ON n.league_id = t.league_id),
     per AS (SELECT w.team_id, w.league_id, w.g0, w.gameweek, count(s.d) AS n, sum(s.d) AS d
             FROM weeks w LEFT JOIN sides s ON s.team_id = w.team_id AND s.gameweek = w.gameweek GROUP BY ALL)
SELECT team_id, league_id, g0 AS from_gameweek, greatest(g0, least(g0 + 4, 38)) AS to_gameweek, sum(n) AS n_fixtures,
       count(*) FILTER (WHERE n = 0) AS n_blank, count(*) FILTER (WHERE n > 1) AS n_double,
       sum(d) / sum(n) AS mean_difficulty
FROM per GROUP BY team_id, league_id, g0
"""
