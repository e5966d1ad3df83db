"""Latest-landing selection for the landed document tables.

Every feed is landed repeatedly; the current version of a key is the row with the greatest
ordering key (usually ``fetched_at``). The selection is an aggregate (``max_by``) rather than a
ranking window, so Spark combines map-side: a key with a huge number of landings is reduced
in every task before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadcraft.functions.text import decimal_or_null
from squadcraft.sources import reference_sql as rs


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Rows tied on the ordering key must be copies (true for every landed table), so the
    pick among them does not matter.
    """
    payload = [c for c in df.columns if c not in keys]
    order_key = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), order_key).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload]).select(*df.columns)


def current_elements(elements: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current player rows: per id, the landing with the latest ``fetched_at``.

    Naming the ``columns`` needed keeps the scan to them: the row is carried through the
    aggregate as one struct, which Catalyst cannot prune afterwards.
    """
    if columns is not None:
        keep = ["id", *[c for c in columns if c not in ("id", "fetched_at")], "fetched_at"]
        elements = elements.select(*keep)
    return latest_per_key(elements, ["id"], ["fetched_at"])


def latest_summaries(summaries: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Per element, the summary document with the latest ``fetched_at``.

    Naming the match ``fields`` needed keeps the scan and the shuffle to them: entries are cut down
    before the documents go through the aggregate.
    """
    if fields is not None:
        entries = F.arrays_zip(*[F.col(f"history.{f}") for f in fields])
        summaries = summaries.select("element", "league_id", "fetched_at", entries.alias("history"))
    return latest_per_key(summaries, ["element"], ["fetched_at"])


def latest_bootstrap(bootstrap: DataFrame) -> DataFrame:
    """Per league, the calendar landing with the latest ``fetched_at``."""
    return latest_per_key(bootstrap, ["league_id"], ["fetched_at"])


def latest_picks_per_event(picks: DataFrame) -> DataFrame:
    """Per (entry, event), the picks document with the latest ``fetched_at``."""
    return latest_per_key(picks, ["entry", "event"], ["fetched_at"])


def latest_picks_per_entry(picks: DataFrame) -> DataFrame:
    """Per entry, the picks document of the largest event, then the latest ``fetched_at``."""
    return latest_per_key(picks, ["entry"], ["event", "fetched_at"])


def current_players(elements: DataFrame) -> DataFrame:
    """Normalised current player snapshot with renamed columns and numeric ownership."""
    cur = current_elements(elements)
    return cur.select(
        F.col("id").alias("player_id"),
        F.col("web_name").alias("player_name"),
        "first_name",
        "second_name",
        "element_type",
        F.col("team").alias("team_id"),
        "team_code",
        "now_cost",
        decimal_or_null(F.col("selected_by_percent")).alias("selected_by_percent"),
        "chance_of_playing_next_round",
        "chance_of_playing_this_round",
        "status",
        "news",
        "league_id",
        "fetched_at",
    )


def price_moves(elements: DataFrame) -> DataFrame:
    """Players whose price or club changed between their previous and latest landing.

    Both landings are picked with aggregates (the latest, then the latest before it), so a
    player landed very often is still reduced map-side.
    """
    cols = ["now_cost", "team", "fetched_at"]
    latest = latest_per_key(elements.select("id", *cols), ["id"], ["fetched_at"])
    mark = latest.select("id", F.col("fetched_at").alias("_last"))
    earlier = elements.select("id", *cols).join(mark, "id").where(F.col("fetched_at") < F.col("_last")).drop("_last")
    before = latest_per_key(earlier, ["id"], ["fetched_at"]).select(
        "id", F.col("now_cost").alias("previous_cost"), F.col("team").alias("previous_team_id"),
        F.col("fetched_at").alias("previous_fetched_at"))
    joined = latest.join(before, "id")
    return joined.where(
        (F.col("now_cost") != F.col("previous_cost")) | (F.col("team") != F.col("previous_team_id"))
    ).select(
        F.col("id").alias("player_id"), "previous_cost", "now_cost",
        (F.col("now_cost") - F.col("previous_cost")).alias("cost_change"), "previous_team_id",
        F.col("team").alias("team_id"), (F.col("team") != F.col("previous_team_id")).alias("changed_club"),
        "previous_fetched_at", "fetched_at",
    )


# --- reference SQL (DuckDB) -------------------------------------------------------------------

CURRENT_PLAYERS_SQL = f"""
WITH {rs.CUR_EL}
SELECT id AS player_id, web_name AS player_name, first_name, second_name, element_type, team AS team_id,
       team_code, now_cost, {rs.decimal("selected_by_percent")} AS selected_by_percent,
       chance_of_playing_next_round, chance_of_playing_this_round, status, news, league_id, fetched_at
FROM cur_el
"""

PRICE_MOVES_SQL = """
WITH d AS (SELECT DISTINCT id, now_cost, team, fetched_at FROM elements),
     r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM d),
     l AS (SELECT * FROM r WHERE rn = 1), p AS (SELECT * FROM r WHERE rn = 2)
SELECT l.id AS player_id, p.now_cost AS previous_cost, l.now_cost, l.now_cost - p.now_cost AS cost_change,
       p.team AS previous_team_id, l.team AS team_id, l.team <> p.team AS changed_club,
       p.fetched_at AS previous_fetched_at, l.fetched_at
FROM l JOIN p ON p.id = l.id WHERE l.now_cost <> p.now_cost OR l.team <> p.team
"""
