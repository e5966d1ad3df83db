"""Form features: player, club and opponent rolling means attached to every player match.

Layout of the feature table (one row per player match, doubles never multiply rows):
base columns, player form, player venue form, own club form overall and at the venue, and the
opponent's form overall, at its own venue and against the player's position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadcraft.operators.rolling import (
    PLAYER_STATS, TEAM_STATS, rolling_form, rolling_means, rolling_name, window_tasks,
)
from squadcraft.sources import reference_sql as rs

PERIOD = 5
BASE_COLUMNS = ["player_id", "team_id", "gameweek", "was_home", "element_type", "opponent_team"]

EXTRA_COLUMNS = ["fixture_id", "total_points", "team_h_difficulty", "team_a_difficulty",
                 "chance_of_playing_next_round", "value", "selected_by_percent", "league_id"]

# Dataset columns that each kind of form reads; naming them keeps the scans to these fields.
PLAYER_INPUTS = ["player_id", "fixture_id", "gameweek", "was_home", *PLAYER_STATS]
CLUB_INPUTS = ["team_id", "gameweek", "was_home", "team_code", *TEAM_STATS]
FEATURE_INPUTS = list(dict.fromkeys([*BASE_COLUMNS, *EXTRA_COLUMNS, *PLAYER_INPUTS, *CLUB_INPUTS]))

PLAYER_SUFFIX = ""
PLAYER_VENUE_SUFFIX = "home_away"
TEAM_SUFFIX = "team_overall"
TEAM_VENUE_SUFFIX = "team_home_away"
TEAM_POSITION_SUFFIX = "team_position"
OPPONENT_TAG = "_opponent"


def names(stats, suffix: str, period: int = PERIOD) -> list[str]:
    return [rolling_name(s, period, suffix) for s in stats]


def player_form(dataset: DataFrame, period: int = PERIOD) -> DataFrame:
    """Player form over both venues; one row per dataset row."""
    return rolling_form(dataset, ["player_id"], period, PLAYER_STATS, PLAYER_SUFFIX,
                        keep=["player_id", "fixture_id", "gameweek"])


def player_venue_form(dataset: DataFrame, period: int = PERIOD) -> DataFrame:
    """Player form split by venue; one row per dataset row."""
    return rolling_form(dataset, ["player_id", "was_home"], period, PLAYER_STATS, PLAYER_VENUE_SUFFIX,
                        keep=["player_id", "fixture_id", "gameweek", "was_home"])


def lagged_player_form(dataset: DataFrame, period: int = PERIOD) -> DataFrame:
    """Leakage-free player form: the ``period`` gameweeks before the match, the match excluded."""
    return rolling_form(dataset, ["player_id"], period, PLAYER_STATS, include_current=False,
                        keep=["player_id", "fixture_id", "gameweek"], name=lambda s: f"{s}_lagged_{period}i")


def _rollup(dataset: DataFrame, keys: list[str]) -> DataFrame:
    """Club-match rollup: goals and expected goals summed (0 when all null), conceded maximised."""
    return dataset.groupBy(*keys).agg(
        F.coalesce(F.sum("expected_goals"), F.lit(0.0)).alias("expected_goals"),
        F.max("expected_goals_conceded").alias("expected_goals_conceded"),
        F.coalesce(F.sum("goals_scored"), F.lit(0)).cast("bigint").alias("goals_scored"),
        F.max("goals_conceded").alias("goals_conceded"),
        F.max("team_code").alias("team_code"),
    )


def team_match_rollup(dataset: DataFrame) -> DataFrame:
    """One row per (club, gameweek, venue); two same-venue matches in a gameweek merge."""
    return _rollup(dataset, ["team_id", "gameweek", "was_home"])


def team_position_rollup(dataset: DataFrame) -> DataFrame:
    """The club rollup split by the players' current position."""
    return _rollup(dataset, ["team_id", "gameweek", "was_home", "element_type"])


def team_form(rollup: DataFrame, period: int = PERIOD) -> DataFrame:
    """Club form over both venues, one row per (club, gameweek) present."""
    return rollup.select(
        "team_id", "gameweek", *rolling_means(["team_id"], period, TEAM_STATS, TEAM_SUFFIX),
    ).dropDuplicates(["team_id", "gameweek"])


def team_venue_form(rollup: DataFrame, period: int = PERIOD) -> DataFrame:
    """Club form per venue, one row per rollup row."""
    return rollup.select(
        "team_id", "gameweek", "was_home",
        *rolling_means(["team_id", "was_home"], period, TEAM_STATS, TEAM_VENUE_SUFFIX),
    )


def team_position_form(position_rollup: DataFrame, period: int = PERIOD) -> DataFrame:
    """Club form per player position over both venues, one row per (club, position, gameweek)."""
    return position_rollup.select(
        "team_id", "element_type", "gameweek",
        *rolling_means(["team_id", "element_type"], period, TEAM_STATS, TEAM_POSITION_SUFFIX),
    ).dropDuplicates(["team_id", "element_type", "gameweek"])


def own_team_form(dataset: DataFrame) -> DataFrame:
    """Each player match with its own club's form, overall and at the match venue."""
    rollup = team_match_rollup(dataset)
    base = dataset.select("player_id", "fixture_id", "team_id", "gameweek", "was_home")
    return (
        base.join(team_form(rollup), ["team_id", "gameweek"], "left")
        .join(team_venue_form(rollup), ["team_id", "gameweek", "was_home"], "left")
        .select("player_id", "fixture_id", "team_id", "gameweek", "was_home",
                *names(TEAM_STATS, TEAM_SUFFIX), *names(TEAM_STATS, TEAM_VENUE_SUFFIX))
    )


def _club_forms(dataset: DataFrame, period: int) -> DataFrame:
    """One row per (club, gameweek) with its form overall, and by venue and by position as maps."""
    rollup = team_match_rollup(dataset)

    def by(form: DataFrame, key: str, suffix: str, name: str) -> DataFrame:
        entry = F.struct(key, F.struct(*names(TEAM_STATS, suffix, period)))
        return form.where(F.col(key).isNotNull()).groupBy("team_id", "gameweek").agg(F.map_from_entries(F.collect_list(entry)).alias(name))

    club = ["team_id", "gameweek"]
    return (
        team_form(rollup, period).select(*club, F.struct(*names(TEAM_STATS, TEAM_SUFFIX, period)).alias("overall"))
        .join(by(team_venue_form(rollup, period), "was_home", TEAM_VENUE_SUFFIX, "venues"), club, "left")
        .join(by(team_position_form(team_position_rollup(dataset), period), "element_type", TEAM_POSITION_SUFFIX, "positions"), club, "left")
    )


_MATCH_INPUTS = list(dict.fromkeys([*BASE_COLUMNS, *EXTRA_COLUMNS, *PLAYER_STATS]))


def _with_club_forms(matches: DataFrame, dataset: DataFrame, period: int) -> DataFrame:
    """The ``matches`` with the forms of their two clubs, which rest on the whole dataset.

    The forms of a club in a gameweek are gathered in one row, so a match meets its two clubs in two joins.
    """
    forms = _club_forms(dataset, period)

    def columns(form: F.Column, suffix: str, tag: str = "") -> list[F.Column]:
        return [form[n].alias(n + tag) for n in names(TEAM_STATS, suffix, period)]

    own = forms.select("team_id", "gameweek", F.col("overall").alias("own"), F.col("venues").alias("own_venues"))
    other = forms.select(F.col("team_id").alias("opponent_team"), "gameweek", F.col("overall").alias("other"), "venues", "positions")
    met = matches.join(own, ["team_id", "gameweek"], "left").select(
        *matches.columns, *columns(F.col("own"), TEAM_SUFFIX), *columns(F.try_element_at("own_venues", "was_home"), TEAM_VENUE_SUFFIX))
    # The opponent's venue is the other side of the player's venue.
    return met.join(other, ["opponent_team", "gameweek"], "left").select(
        *met.columns, *columns(F.col("other"), TEAM_SUFFIX, OPPONENT_TAG),
        *columns(F.try_element_at("venues", ~F.col("was_home")), TEAM_VENUE_SUFFIX, OPPONENT_TAG),
        *columns(F.try_element_at("positions", "element_type"), TEAM_POSITION_SUFFIX, OPPONENT_TAG))


def _with_player_forms(matches: DataFrame, dataset: DataFrame, period: int) -> DataFrame:
    """All ``matches`` with the player's form instead of its stats; both kinds of form are windows over one shuffle by player."""
    by_player = matches.repartition(window_tasks(dataset.sparkSession, dataset.count()), "player_id")
    clubs = [c for c in matches.columns if c not in _MATCH_INPUTS]
    return by_player.select(
        *BASE_COLUMNS, *EXTRA_COLUMNS, *clubs,
        *rolling_means(["player_id"], period, PLAYER_STATS, PLAYER_SUFFIX),
        *rolling_means(["player_id", "was_home"], period, PLAYER_STATS, PLAYER_VENUE_SUFFIX),
    )


def feature_table(dataset: DataFrame, period: int = PERIOD) -> DataFrame:
    """Base columns plus the 52 rolling features of every player match.

    The clubs' forms come before the player form, while the rows are narrow.
    """
    met = _with_club_forms(dataset.select(*_MATCH_INPUTS), dataset, period)
    return _with_player_forms(met, dataset, period).select(*BASE_COLUMNS, *EXTRA_COLUMNS, *rolling_feature_names(period))


def latest_features(dataset: DataFrame, period: int = PERIOD) -> DataFrame:
    """Per (player, venue), the feature row of the latest gameweek (then the larger fixture id).

    Only these matches, two of a player's many, move on to meet their clubs.
    """
    formed = _with_player_forms(dataset.select(*_MATCH_INPUTS), dataset, period)
    latest = Window.partitionBy("player_id", "was_home").orderBy(F.desc("gameweek"), F.desc("fixture_id"))
    last = formed.select("*", F.row_number().over(latest).alias("_rn")).where(F.col("_rn") == 1).drop("_rn")
    return _with_club_forms(last, dataset, period).select(*BASE_COLUMNS, *EXTRA_COLUMNS, *rolling_feature_names(period))


def rolling_feature_names(period: int = PERIOD) -> list[str]:
    """The 52 rolling feature names in model order."""
    return (
        names(PLAYER_STATS, PLAYER_SUFFIX, period)
        + names(PLAYER_STATS, PLAYER_VENUE_SUFFIX, period)
        + names(TEAM_STATS, TEAM_SUFFIX, period)
        + names(TEAM_STATS, TEAM_VENUE_SUFFIX, period)
        + [n + OPPONENT_TAG for n in names(TEAM_STATS, TEAM_SUFFIX, period)]
        + [n + OPPONENT_TAG for n in names(TEAM_STATS, TEAM_VENUE_SUFFIX, period)]
        + [n + OPPONENT_TAG for n in names(TEAM_STATS, TEAM_POSITION_SUFFIX, period)]
    )


# Non-rolling features: price, availability and ownership, and the fixture's difficulty.
EXTRA_FEATURES = ["chance_of_playing_next_round", "value", "selected_by_percent", "fixture_difficulty"]


def model_features(period: int = PERIOD) -> list[str]:
    """The 58 model features in training order."""
    return ["was_home", "element_type", *rolling_feature_names(period), *EXTRA_FEATURES]


def fixture_difficulty(was_home: str = "was_home") -> F.Column:
    """Difficulty seen by the player's side: the home rating at home, else the away rating."""
    return F.when(F.col(was_home), F.col("team_h_difficulty")).otherwise(F.col("team_a_difficulty"))


def player_fixture_difficulty(dataset: DataFrame) -> DataFrame:
    return dataset.select("player_id", "fixture_id", "was_home", fixture_difficulty().alias("fixture_difficulty"))


def training_table(dataset: DataFrame, period: int = PERIOD) -> DataFrame:
    """Model training rows: ids, label and the 58 features; rows with no rolling value dropped."""
    feats = feature_table(dataset, period).withColumn("fixture_difficulty", fixture_difficulty())
    rolling = rolling_feature_names(period)
    out = feats.select("player_id", "fixture_id", "team_id", "gameweek", "opponent_team", "league_id",
                       "total_points", *model_features(period))
    return out.dropna(how="all", subset=rolling)


# --- reference SQL (DuckDB) -------------------------------------------------------------------

def _sql_means(stats, window: str, suffix: str, period: int = PERIOD) -> str:
    return ", ".join(f"avg(CAST({s} AS DOUBLE)) OVER {window} AS {rolling_name(s, period, suffix)}" for s in stats)


_RANGE = "ORDER BY gameweek RANGE BETWEEN 4 PRECEDING AND CURRENT ROW"
_ROLLUP = ("coalesce(sum(expected_goals), 0) AS expected_goals, max(expected_goals_conceded) AS expected_goals_conceded, "
           "coalesce(sum(goals_scored), 0) AS goals_scored, max(goals_conceded) AS goals_conceded, "
           "max(team_code) AS team_code")
_TEAM_CTES = (
    f"roll AS (SELECT team_id, gameweek, was_home, {_ROLLUP} FROM ds GROUP BY ALL), "
    f"tform AS (SELECT DISTINCT team_id, gameweek, {_sql_means(TEAM_STATS, f'(PARTITION BY team_id {_RANGE})', TEAM_SUFFIX)} "
    "FROM roll), "
    f"tvenue AS (SELECT team_id, gameweek, was_home, "
    f"{_sql_means(TEAM_STATS, f'(PARTITION BY team_id, was_home {_RANGE})', TEAM_VENUE_SUFFIX)} FROM roll)"
)

PLAYER_ROLLING_FORM_SQL = f"""
WITH {rs.DATASET_CTES}
SELECT player_id, fixture_id, gameweek, {_sql_means(PLAYER_STATS, f'(PARTITION BY player_id {_RANGE})', '')} FROM ds
"""

PLAYER_VENUE_FORM_SQL = f"""
WITH {rs.DATASET_CTES}
SELECT player_id, fixture_id, gameweek, was_home,
       {_sql_means(PLAYER_STATS, f'(PARTITION BY player_id, was_home {_RANGE})', PLAYER_VENUE_SUFFIX)} FROM ds
"""

LAGGED_PLAYER_FORM_SQL = f"""
WITH {rs.DATASET_CTES}
SELECT player_id, fixture_id, gameweek,
       {", ".join(f"avg(CAST({s} AS DOUBLE)) OVER (PARTITION BY player_id ORDER BY gameweek RANGE BETWEEN 5 PRECEDING AND 1 PRECEDING) AS {s}_lagged_5i" for s in PLAYER_STATS)}
FROM ds
"""

CUSTOM_ROLLING_FORM_SQL = f"""
WITH {rs.DATASET_CTES}
SELECT player_id, fixture_id, gameweek,
       avg(CAST(minutes AS DOUBLE)) OVER w AS minutes_rolling_previous_3i_,
       avg(CAST(total_points AS DOUBLE)) OVER w AS total_points_rolling_previous_3i_
FROM ds WINDOW w AS (PARTITION BY player_id ORDER BY gameweek RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

TEAM_MATCH_ROLLUP_SQL = f"""
WITH {rs.DATASET_CTES}
SELECT team_id, gameweek, was_home, {_ROLLUP} FROM ds GROUP BY ALL
"""

TEAM_POSITION_ROLLUP_SQL = f"""
WITH {rs.DATASET_CTES}
SELECT team_id, gameweek, was_home, element_type, {_ROLLUP} FROM ds GROUP BY ALL
"""

TEAM_FORM_SQL = f"""
WITH {rs.DATASET_CTES}, {_TEAM_CTES}
SELECT * FROM tform
"""

TEAM_VENUE_FORM_SQL = f"""
WITH {rs.DATASET_CTES}, {_TEAM_CTES}
SELECT * FROM tvenue
"""

TEAM_POSITION_FORM_SQL = f"""
WITH {rs.DATASET_CTES},
     proll AS (SELECT team_id, gameweek, was_home, element_type, {_ROLLUP} FROM ds GROUP BY ALL)
SELECT DISTINCT team_id, element_type, gameweek,
       {_sql_means(TEAM_STATS, f'(PARTITION BY team_id, element_type {_RANGE})', TEAM_POSITION_SUFFIX)}
FROM proll
"""

OWN_TEAM_FORM_SQL = f"""
WITH {rs.DATASET_CTES}, {_TEAM_CTES}
SELECT d.player_id, d.fixture_id, d.team_id, d.gameweek, d.was_home,
       {", ".join("f." + n for n in names(TEAM_STATS, TEAM_SUFFIX))},
       {", ".join("v." + n for n in names(TEAM_STATS, TEAM_VENUE_SUFFIX))}
FROM ds d LEFT JOIN tform f ON f.team_id = d.team_id AND f.gameweek = d.gameweek
LEFT JOIN tvenue v ON v.team_id = d.team_id AND v.gameweek = d.gameweek AND v.was_home = d.was_home
"""

PLAYER_FIXTURE_DIFFICULTY_SQL = f"""
WITH {rs.DATASET_CTES}
SELECT player_id, fixture_id, was_home,
       CASE WHEN was_home THEN team_h_difficulty ELSE team_a_difficulty END AS fixture_difficulty FROM ds
"""

INCREMENTAL_FEATURE_REFRESH_SQL = f"""
WITH {rs.DATASET_CTES}, {_TEAM_CTES}
SELECT d.player_id, d.fixture_id, d.gameweek,
       avg(CAST(d.total_points AS DOUBLE)) OVER (PARTITION BY d.player_id ORDER BY d.gameweek
           RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS total_points_rolling_previous_5i_,
       f.goals_scored_rolling_previous_5i_team_overall
FROM ds d LEFT JOIN tform f ON f.team_id = d.team_id AND f.gameweek = d.gameweek
"""

_OPPONENT = {"tform": TEAM_SUFFIX, "tvenue": TEAM_VENUE_SUFFIX, "tpos": TEAM_POSITION_SUFFIX}
FEATURE_TABLE_SQL = f"""
WITH {rs.DATASET_CTES}, {_TEAM_CTES},
     proll AS (SELECT team_id, gameweek, was_home, element_type, {_ROLLUP} FROM ds GROUP BY ALL),
     tpos AS (SELECT DISTINCT team_id, element_type, gameweek,
              {_sql_means(TEAM_STATS, f'(PARTITION BY team_id, element_type {_RANGE})', TEAM_POSITION_SUFFIX)} FROM proll)
SELECT {", ".join("d." + c for c in [*BASE_COLUMNS, *EXTRA_COLUMNS])},
       {_sql_means(PLAYER_STATS, f'(PARTITION BY d.player_id {_RANGE.replace("gameweek", "d.gameweek")})', PLAYER_SUFFIX).replace("CAST(", "CAST(d.")},
       {_sql_means(PLAYER_STATS, f'(PARTITION BY d.player_id, d.was_home {_RANGE.replace("gameweek", "d.gameweek")})', PLAYER_VENUE_SUFFIX).replace("CAST(", "CAST(d.")},
       {", ".join("own." + n for n in names(TEAM_STATS, TEAM_SUFFIX))},
       {", ".join("own_venue." + n for n in names(TEAM_STATS, TEAM_VENUE_SUFFIX))},
       {", ".join(f"{t}.{n} AS {n}{OPPONENT_TAG}" for t, suffix in _OPPONENT.items() for n in names(TEAM_STATS, suffix))}
FROM ds d
LEFT JOIN tform own ON own.team_id = d.team_id AND own.gameweek = d.gameweek
LEFT JOIN tvenue own_venue ON own_venue.team_id = d.team_id AND own_venue.gameweek = d.gameweek AND own_venue.was_home = d.was_home
LEFT JOIN tform ON tform.team_id = d.opponent_team AND tform.gameweek = d.gameweek
LEFT JOIN tvenue ON tvenue.team_id = d.opponent_team AND tvenue.gameweek = d.gameweek AND tvenue.was_home <> d.was_home
LEFT JOIN tpos ON tpos.team_id = d.opponent_team AND tpos.gameweek = d.gameweek AND tpos.element_type = d.element_type
"""

MODEL_FEATURE_LIST_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{n}')" for i, n in enumerate(model_features())) + ") AS t(position, feature)"
