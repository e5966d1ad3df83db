"""Flattening of landed player-summary documents into typed match-history rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadcraft.functions.text import decimal_or_null, is_decimal_text
from squadcraft.operators.snapshots import latest_summaries
from squadcraft.sources import reference_sql as rs

# Match stats the feed sends as text; all are read as decimals on ingest.
TEXT_STATS = [
    "influence", "creativity", "threat", "ict_index",
    "expected_goals", "expected_assists", "expected_goal_involvements", "expected_goals_conceded",
]

# Output column order of a flattened history row.
HISTORY_COLUMNS = [
    "player_id", "fixture_id", "gameweek", "opponent_team", "total_points", "was_home",
    "kickoff_time", "team_h_score", "team_a_score", "minutes", "goals_scored", "assists",
    "clean_sheets", "goals_conceded", "own_goals", "penalties_saved", "penalties_missed",
    "yellow_cards", "red_cards", "saves", "bonus", "bps", "influence", "creativity", "threat",
    "ict_index", "expected_goals", "expected_assists", "expected_goal_involvements",
    "expected_goals_conceded", "value", "transfers_balance", "selected", "transfers_in",
    "transfers_out", "starts", "league_id",
]

_RENAMES = {"player_id": "element", "fixture_id": "fixture", "gameweek": "round"}


def explode_entries(summaries: DataFrame, extra: tuple[str, ...] = ("league_id",)) -> DataFrame:
    """One raw (untyped) row per history entry; equal entries within a document count once.

    ``array_distinct`` removes repeated entries inside the document itself, so no shuffle
    is needed: the rows stay partitioned the way the documents were.
    """
    return summaries.select(*extra, F.inline(F.array_distinct("history")))


def entry_fields(columns: Sequence[str]) -> list[str]:
    """The raw entry fields behind history columns; player and fixture are always among them."""
    return list(dict.fromkeys(_RENAMES.get(c, c) for c in ("player_id", "fixture_id", *columns) if c != "league_id"))


def typed_entries(entries: DataFrame, carry: tuple[str, ...] = ("league_id",),
                  columns: Sequence[str] = HISTORY_COLUMNS) -> DataFrame:
    """Rename and type raw history entries into the flattened history layout (or some ``columns`` of it)."""
    cols = []
    for name in columns:
        if name in carry:
            cols.append(F.col(name))
        elif name in TEXT_STATS:
            cols.append(decimal_or_null(F.col(name)).alias(name))
        else:
            cols.append(F.col(_RENAMES.get(name, name)).alias(name))
    extra = [F.col(c) for c in carry if c not in HISTORY_COLUMNS]
    return entries.select(*cols, *extra)


def flatten_histories(summaries: DataFrame) -> DataFrame:
    """One typed row per (player, fixture) from each player's latest summary document."""
    return typed_entries(explode_entries(latest_summaries(summaries)))


def quarantine_unparsable_stats(summaries: DataFrame) -> DataFrame:
    """Every text stat of the latest documents that cannot be read as a decimal number."""
    return unparsable_stats(latest_summaries(summaries, entry_fields(TEXT_STATS)))


def unparsable_stats(latest: DataFrame) -> DataFrame:
    """The unparsable text stats of documents that are already the latest of their players."""
    entries = explode_entries(latest, extra=())
    stacked = entries.select(
        F.col("element").alias("player_id"),
        F.col("fixture").alias("fixture_id"),
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("field"), F.col(name).alias("raw_value")) for name in TEXT_STATS
        ])),
    )
    bad = stacked.where(~is_decimal_text(F.col("raw_value")))
    # A fixture listed twice with different text would repeat a key; keep one row per key.
    return bad.dropDuplicates(["player_id", "fixture_id", "field"])


# --- reference SQL (DuckDB) -------------------------------------------------------------------

FLATTEN_HISTORIES_SQL = f"""
WITH {rs.LAT_SU}, {rs.RAW_ENT}, {rs.HIST}
SELECT * FROM hist
"""

QUARANTINE_UNPARSABLE_STATS_SQL = f"""
WITH {rs.LAT_SU}, {rs.RAW_ENT},
     stacked AS (SELECT element AS player_id, fixture AS fixture_id, unnest([
        {", ".join(f"{{'field': '{s}', 'raw_value': {s}}}" for s in rs.TEXT_STATS)}]) AS kv FROM raw_ent)
SELECT DISTINCT player_id, fixture_id, kv.field AS field, kv.raw_value AS raw_value FROM stacked
WHERE kv.raw_value IS NULL OR NOT regexp_full_match(regexp_replace(kv.raw_value, '^\\s+|\\s+$', '', 'g'),
      '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
"""
