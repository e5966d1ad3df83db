"""The player-match dataset: history entries joined to players, clubs and finished fixtures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadcraft.functions.text import decimal_or_null
from squadcraft.operators.histories import entry_fields, explode_entries, typed_entries
from squadcraft.operators.snapshots import current_elements, latest_summaries
from squadcraft.sources import reference_sql as rs

# Player columns carried into the dataset, in output order.
PLAYER_COLUMNS = [
    "chance_of_playing_next_round", "chance_of_playing_this_round", "element_type", "first_name",
    "second_name", "player_id", "now_cost", "selected_by_percent", "team_code", "player_name",
]
# History columns carried into the dataset, in output order.
ENTRY_COLUMNS = [
    "opponent_team", "total_points", "was_home", "kickoff_time", "team_h_score", "team_a_score",
    "gameweek", "minutes", "goals_scored", "assists", "clean_sheets", "goals_conceded", "own_goals",
    "penalties_saved", "penalties_missed", "yellow_cards", "red_cards", "saves", "bonus", "bps",
    "influence", "creativity", "threat", "ict_index", "expected_goals", "expected_assists",
    "expected_goal_involvements", "expected_goals_conceded", "value", "transfers_balance",
    "selected", "transfers_in", "transfers_out", "fixture_id",
]
CLUB_COLUMNS = ["team_id", "team_name", "team_name_short"]
FIXTURE_COLUMNS = ["team_h", "team_a", "team_h_difficulty", "team_a_difficulty"]
DATASET_COLUMNS = PLAYER_COLUMNS + ENTRY_COLUMNS + CLUB_COLUMNS + FIXTURE_COLUMNS + ["league_id"]


def player_columns(elements: DataFrame, columns: Sequence[str] = DATASET_COLUMNS) -> DataFrame:
    """Current players in dataset naming with the ``columns`` named, and ownership read as a number."""
    source = {"player_id": "id", "player_name": "web_name"}
    wanted = [c for c in [*PLAYER_COLUMNS, "league_id"] if c in columns or c in ("player_id", "team_code")]
    current = current_elements(elements, [source.get(c, c) for c in wanted])
    return current.select(*[
        decimal_or_null(F.col(c)).alias(c) if c == "selected_by_percent" else F.col(source.get(c, c)).alias(c)
        for c in wanted])


def history_rows(summaries: DataFrame, columns: Sequence[str] = ENTRY_COLUMNS) -> DataFrame:
    """Typed history rows of each player's latest document, one per fixture, with the ``columns`` named."""
    columns = list(dict.fromkeys(["player_id", "fixture_id", *columns]))
    latest = latest_summaries(summaries, entry_fields(columns))
    return typed_entries(explode_entries(latest, extra=()), carry=(), columns=columns)


def build_dataset(elements: DataFrame, summaries: DataFrame, teams: DataFrame, fixtures: DataFrame,
                  columns: Sequence[str] = DATASET_COLUMNS, tasks: int | None = None) -> DataFrame:
    """One row per (player, finished fixture) of the latest history documents.

    Inner joins: history ⋈ current player on player id, ⋈ clubs on the player's team code,
    ⋈ finished fixtures on fixture id. The club and fixture tables are dimension-sized, so
    AQE turns those joins into broadcasts once it has measured them. Only the match fields behind
    the ``columns`` named are read from the documents. See ``join_dataset`` for ``tasks``.
    """
    history = history_rows(summaries, [c for c in columns if c in ENTRY_COLUMNS])
    return dataset_from_history(elements, history, teams, fixtures, columns, tasks)


def dataset_from_history(elements: DataFrame, history: DataFrame, teams: DataFrame, fixtures: DataFrame,
                         columns: Sequence[str] = DATASET_COLUMNS, tasks: int | None = None) -> DataFrame:
    """The dataset from already flattened, typed history rows (for example a stored table)."""
    clubs = teams.select(
        F.col("code").alias("team_code"), F.col("id").alias("team_id"),
        F.col("name").alias("team_name"), F.col("short_name").alias("team_name_short"),
    )
    return join_dataset(player_columns(elements, columns), history, clubs, fixtures.withColumnRenamed("id", "fixture_id"), columns, tasks)


def join_dataset(players: DataFrame, history: DataFrame, clubs: DataFrame, fixtures: DataFrame,
                 columns: Sequence[str] = DATASET_COLUMNS, tasks: int | None = None) -> DataFrame:
    """The dataset from normalised tables: current players, typed history rows, clubs and all fixtures.

    With ``tasks`` the rows come dealt out by player to that many tasks, ready for windows over each player's matches.
    The fixtures are then looked up by hash, so no task sorts entries, whose number it doesn't bound.
    """
    entries = history.select("player_id", "fixture_id", *[c for c in columns if c in ENTRY_COLUMNS and c != "fixture_id"])
    owned = [c for c in [*PLAYER_COLUMNS, "league_id"] if c in columns or c in ("player_id", "team_code")]
    finished = fixtures.where(F.col("finished")).select("fixture_id", *FIXTURE_COLUMNS)
    # Players meet their clubs first, so the many entries move once for their fixture and once for their player.
    placed = players.select(*owned).join(clubs.select("team_code", *CLUB_COLUMNS), "team_code")
    played = entries.join(finished.hint("shuffle_hash") if tasks else finished, "fixture_id")
    return (played.repartition(tasks, "player_id") if tasks else played).join(placed, "player_id").select(*columns)


def as_played(dataset: DataFrame, teams: DataFrame) -> DataFrame:
    """The dataset with each player's club and price at the time of the match instead of today's.

    The club is the side of the fixture that the player was on, and the price the one of that match, so form
    built on the result credits a transferred player's past to the former club. A match that does not say
    which side or price keeps today's. The club table is dimension-sized.
    """
    clubs = teams.select(F.col("id").alias("team_id"), F.col("code").alias("team_code"),
                         F.col("name").alias("team_name"), F.col("short_name").alias("team_name_short"))
    side = F.when(F.col("was_home"), F.col("team_h")).when(~F.col("was_home"), F.col("team_a"))
    played = dataset.withColumns({"team_id": F.coalesce(side, "team_id"), "now_cost": F.coalesce("value", "now_cost")})
    return played.drop("team_code", "team_name", "team_name_short").join(clubs, "team_id", "left").select(*dataset.columns)


# --- reference SQL (DuckDB) -------------------------------------------------------------------

DATASET_SQL = f"""
WITH {rs.DATASET_CTES}
SELECT * FROM ds
"""

DATASET_AS_PLAYED_SQL = f"""
WITH {rs.DATASET_CTES},
     p AS (SELECT *, coalesce(CASE WHEN was_home THEN team_h WHEN NOT was_home THEN team_a END, team_id) AS club FROM ds)
SELECT p.* EXCLUDE (club) REPLACE (p.club AS team_id, coalesce(p.value, p.now_cost) AS now_cost, t.code AS team_code,
                                   t.name AS team_name, t.short_name AS team_name_short)
FROM p LEFT JOIN teams t ON t.id = p.club
"""
