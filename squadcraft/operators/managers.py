"""Manager tables derived from landed picks documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadcraft.operators.snapshots import current_elements, latest_picks_per_entry, latest_picks_per_event

# Position labels by element_type 1-4.
POSITION_LABELS = {1: "GK", 2: "DEF", 3: "MID", 4: "FWD"}
SQUAD_QUOTA = {1: 2, 2: 5, 3: 5, 4: 3}
XI_MINIMUM = {1: 1, 2: 3, 3: 2, 4: 1}
STARTING_SLOTS = 11
MAX_PER_CLUB = 3


def estimated_free_transfers(event_transfers: Column) -> Column:
    """Next gameweek's free transfers: 2 when none were made this gameweek, else 1.

    The transfer cost plays no part; a null count (no entry history) gives null.
    """
    return F.when(event_transfers.isNull(), F.lit(None).cast("bigint")).when(
        event_transfers == 0, F.lit(2).cast("bigint")).otherwise(F.lit(1).cast("bigint"))


def _first_flagged(flag: str) -> Column:
    return F.get(F.filter("picks", lambda p: F.coalesce(p[flag], F.lit(False))), 0)["element"]


def state_columns() -> list[Column]:
    """Squad ids, captain, vice, bank and free transfers of one picks document."""
    return [
        F.transform("picks", lambda p: p["element"]).alias("squad_ids"),
        _first_flagged("is_captain").alias("captain_id"),
        _first_flagged("is_vice_captain").alias("vice_captain_id"),
        F.col("entry_history.bank").alias("bank"),
        estimated_free_transfers(F.col("entry_history.event_transfers")).alias("free_transfers"),
    ]


def manager_state(picks: DataFrame) -> DataFrame:
    """Each manager's current squad state from the latest picks document."""
    latest = latest_picks_per_entry(picks)
    return latest.select("entry", "event", "league_id", *state_columns())


def flatten_picks(picks: DataFrame) -> DataFrame:
    """One row per manager, gameweek and squad slot of the latest document per gameweek."""
    latest = latest_picks_per_event(picks)
    return latest.select("entry", "event", "league_id", "active_chip", F.inline("picks")).select(
        "entry", "event", "position", "element", "multiplier", "is_captain", "is_vice_captain",
        "league_id", "active_chip",
    )


def free_transfer_estimate(picks: DataFrame) -> DataFrame:
    """Estimated free transfers for every manager and landed gameweek with an entry history."""
    latest = latest_picks_per_event(picks.where(F.col("entry_history").isNotNull()))
    return latest.select(
        "entry", "event", F.col("entry_history.event_transfers").alias("event_transfers"),
        estimated_free_transfers(F.col("entry_history.event_transfers")).alias("free_transfers"),
    )


def squad_changes(picks: DataFrame) -> DataFrame:
    """Players brought in and sold between consecutive landed gameweeks of each manager."""
    latest = latest_picks_per_event(picks).select(
        "entry", "event", F.transform("picks", lambda p: p["element"]).alias("ids"),
        F.col("entry_history.event_transfers").alias("reported_transfers"),
        F.col("entry_history.event_transfers_cost").alias("reported_cost"),
    )
    prev = latest.select("entry", (F.col("event") + 1).alias("event"), F.col("ids").alias("prev_ids"))
    joined = latest.join(prev, ["entry", "event"])
    players_in = F.array_sort(F.array_except("ids", "prev_ids"))
    return joined.select(
        "entry", "event", F.size(players_in).cast("bigint").alias("n_in"), players_in.alias("players_in"),
        F.array_sort(F.array_except("prev_ids", "ids")).alias("players_out"),
        "reported_transfers", "reported_cost",
    )


def position_label(element_type: Column) -> Column:
    expr = F.lit("???")
    for code in sorted(POSITION_LABELS, reverse=True):
        expr = F.when(element_type == code, F.lit(POSITION_LABELS[code])).otherwise(expr)
    return expr


def _latest_slots(picks: DataFrame, elements: DataFrame) -> DataFrame:
    """Latest picks per manager, one row per array entry, with the current player attached."""
    latest = latest_picks_per_entry(picks)
    slots = latest.select(
        "entry", "event", "entry_history", F.posexplode("picks").alias("slot", "pick"),
    ).select("entry", "event", "entry_history", "slot", "pick.*")
    players = current_elements(elements, ["web_name", "element_type", "now_cost", "team"]).select(
        F.col("id").alias("element"), "web_name", "element_type", "now_cost", F.col("team").alias("club"))
    return slots.join(players, "element", "left")


def show_current_team(picks: DataFrame, elements: DataFrame) -> DataFrame:
    """Each manager's current roster by position, with names, prices, tags, bank and free transfers.

    A pick without a current player stays as ``ID:<id>`` with label ``???`` and cost 0, sorted
    after the known positions.
    """
    slots = _latest_slots(picks, elements)
    order = Window.partitionBy("entry").orderBy(F.coalesce("element_type", F.lit(9)), "slot")
    cost = F.coalesce(F.col("now_cost"), F.lit(0)).cast("bigint")
    return slots.select(
        "entry",
        F.row_number().over(order).cast("bigint").alias("display_order"),
        "element",
        position_label(F.col("element_type")).alias("position_label"),
        F.coalesce(F.col("web_name"), F.concat(F.lit("ID:"), F.col("element").cast("string"))).alias("player_name"),
        cost.alias("cost"),
        (cost / 10.0).alias("price"),
        "is_captain", "is_vice_captain",
        F.col("entry_history.bank").alias("bank"),
        estimated_free_transfers(F.col("entry_history.event_transfers")).alias("free_transfers"),
    )


def squad_rule_audit(picks: DataFrame, elements: DataFrame) -> DataFrame:
    """Each manager's latest landed squad checked against the squad and line-up rules."""
    slots = _latest_slots(picks, elements)
    starter = F.col("position").between(1, STARTING_SLOTS)

    def n_type(code: int, cond: Column | None = None) -> Column:
        c = F.col("element_type") == code
        return F.count_if(c if cond is None else c & cond)

    per_club = slots.where(F.col("club").isNotNull()).groupBy("entry", "club").agg(F.count("*").alias("n"))
    club_max = per_club.groupBy("entry").agg(F.max("n").alias("max_per_club"))
    agg = slots.groupBy("entry", "event").agg(
        F.count("*").alias("n_picks"),
        F.count_distinct("element").alias("n_distinct"),
        F.count_if(F.col("element_type").isNull()).alias("n_unknown"),
        n_type(1).alias("n_gk"), n_type(2).alias("n_def"), n_type(3).alias("n_mid"), n_type(4).alias("n_fwd"),
        F.count_if(F.coalesce("is_captain", F.lit(False))).alias("n_captains"),
        F.coalesce(F.sum("now_cost"), F.lit(0)).cast("bigint").alias("squad_cost"),
        n_type(1, starter).alias("xi_gk"), n_type(2, starter).alias("xi_def"),
        n_type(3, starter).alias("xi_mid"), n_type(4, starter).alias("xi_fwd"),
        F.count_if(starter & F.coalesce("is_captain", F.lit(False))).alias("xi_captains"),
    )
    out = agg.join(club_max, "entry", "left")
    squad_ok = (
        (F.col("n_picks") == 15) & (F.col("n_distinct") == 15) & (F.col("n_unknown") == 0)
        & (F.col("n_gk") == SQUAD_QUOTA[1]) & (F.col("n_def") == SQUAD_QUOTA[2])
        & (F.col("n_mid") == SQUAD_QUOTA[3]) & (F.col("n_fwd") == SQUAD_QUOTA[4])
        & F.coalesce(F.col("max_per_club") <= MAX_PER_CLUB, F.lit(False))
    )
    xi_ok = (
        (F.col("xi_gk") == XI_MINIMUM[1]) & (F.col("xi_def") >= XI_MINIMUM[2])
        & (F.col("xi_mid") >= XI_MINIMUM[3]) & (F.col("xi_fwd") >= XI_MINIMUM[4])
        & (F.col("xi_captains") == 1)
    )
    longs = ["n_picks", "n_distinct", "n_unknown", "n_gk", "n_def", "n_mid", "n_fwd", "max_per_club", "n_captains"]
    return out.select(
        "entry", "event", *[F.col(c).cast("bigint").alias(c) for c in longs], "squad_cost",
        squad_ok.alias("squad_ok"), xi_ok.alias("xi_ok"),
    )


# --- reference SQL (DuckDB) -------------------------------------------------------------------

_LATEST_PER_EVENT = ("lp AS (SELECT * FROM picks "
                     "QUALIFY row_number() OVER (PARTITION BY entry, event ORDER BY fetched_at DESC) = 1)")
_LATEST_PER_ENTRY = ("le AS (SELECT * FROM picks "
                     "QUALIFY row_number() OVER (PARTITION BY entry ORDER BY event DESC, fetched_at DESC) = 1)")
_FREE = ("CASE WHEN entry_history.event_transfers IS NULL THEN NULL "
         "WHEN entry_history.event_transfers = 0 THEN 2 ELSE 1 END")

FLATTEN_PICKS_SQL = f"""
WITH {_LATEST_PER_EVENT}, u AS (SELECT entry, event, league_id, active_chip, unnest(picks) AS p FROM lp)
SELECT entry, event, p.position AS position, p.element AS element, p.multiplier AS multiplier,
       p.is_captain AS is_captain, p.is_vice_captain AS is_vice_captain, league_id, active_chip FROM u
"""

MANAGER_STATE_SQL = f"""
WITH {_LATEST_PER_ENTRY}
SELECT entry, event, league_id, list_transform(picks, lambda p: p.element) AS squad_ids,
       list_filter(picks, lambda p: coalesce(p.is_captain, false))[1].element AS captain_id,
       list_filter(picks, lambda p: coalesce(p.is_vice_captain, false))[1].element AS vice_captain_id,
       entry_history.bank AS bank, {_FREE} AS free_transfers
FROM le
"""

FREE_TRANSFER_ESTIMATE_SQL = f"""
WITH lp AS (SELECT * FROM picks WHERE entry_history IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY entry, event ORDER BY fetched_at DESC) = 1)
SELECT entry, event, entry_history.event_transfers AS event_transfers, {_FREE} AS free_transfers FROM lp
"""

SQUAD_CHANGES_SQL = f"""
WITH {_LATEST_PER_EVENT},
     s AS (SELECT entry, event, list_transform(picks, lambda p: p.element) AS ids,
                  entry_history.event_transfers AS reported_transfers,
                  entry_history.event_transfers_cost AS reported_cost FROM lp)
SELECT c.entry, c.event,
       len(list_distinct(list_filter(c.ids, lambda x: NOT list_contains(p.ids, x)))) AS n_in,
       list_sort(list_distinct(list_filter(c.ids, lambda x: NOT list_contains(p.ids, x)))) AS players_in,
       list_sort(list_distinct(list_filter(p.ids, lambda x: NOT list_contains(c.ids, x)))) AS players_out,
       c.reported_transfers, c.reported_cost
FROM s c JOIN s p ON p.entry = c.entry AND p.event = c.event - 1
"""

_SLOTS = (
    f"{_LATEST_PER_ENTRY}, "
    "cur_el AS (SELECT * FROM elements QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1), "
    "u AS (SELECT entry, event, entry_history, unnest(picks) AS p, unnest(range(len(picks))) AS slot FROM le), "
    "sl AS (SELECT u.entry, u.event, u.entry_history, u.slot, p.element AS element, p.position AS position, "
    "p.is_captain AS is_captain, p.is_vice_captain AS is_vice_captain, el.web_name, el.element_type, el.now_cost, "
    "el.team AS club FROM u LEFT JOIN cur_el el ON el.id = p.element)"
)

SHOW_CURRENT_TEAM_SQL = f"""
WITH {_SLOTS}
SELECT entry,
       row_number() OVER (PARTITION BY entry ORDER BY coalesce(element_type, 9), slot) AS display_order,
       element,
       CASE element_type WHEN 1 THEN 'GK' WHEN 2 THEN 'DEF' WHEN 3 THEN 'MID' WHEN 4 THEN 'FWD' ELSE '???' END
         AS position_label,
       coalesce(web_name, 'ID:' || CAST(element AS VARCHAR)) AS player_name,
       coalesce(now_cost, 0) AS cost, coalesce(now_cost, 0) / 10.0 AS price, is_captain, is_vice_captain,
       entry_history.bank AS bank, {_FREE} AS free_transfers
FROM sl
"""

SQUAD_RULE_AUDIT_SQL = f"""
WITH {_SLOTS},
     clubs AS (SELECT entry, max(n) AS max_per_club FROM
               (SELECT entry, club, count(*) AS n FROM sl WHERE club IS NOT NULL GROUP BY ALL) GROUP BY entry),
     a AS (SELECT entry, event, count(*) AS n_picks, count(DISTINCT element) AS n_distinct,
                  count(*) FILTER (WHERE element_type IS NULL) AS n_unknown,
                  count(*) FILTER (WHERE element_type = 1) AS n_gk, count(*) FILTER (WHERE element_type = 2) AS n_def,
                  count(*) FILTER (WHERE element_type = 3) AS n_mid, count(*) FILTER (WHERE element_type = 4) AS n_fwd,
                  count(*) FILTER (WHERE coalesce(is_captain, false)) AS n_captains,
                  coalesce(sum(now_cost), 0) AS squad_cost,
                  count(*) FILTER (WHERE element_type = 1 AND position BETWEEN 1 AND 11) AS xi_gk,
                  count(*) FILTER (WHERE element_type = 2 AND position BETWEEN 1 AND 11) AS xi_def,
                  count(*) FILTER (WHERE element_type = 3 AND position BETWEEN 1 AND 11) AS xi_mid,
                  count(*) FILTER (WHERE element_type = 4 AND position BETWEEN 1 AND 11) AS xi_fwd,
                  count(*) FILTER (WHERE position BETWEEN 1 AND 11 AND coalesce(is_captain, false)) AS xi_captains
           FROM sl GROUP BY entry, event)
SELECT a.entry, a.event, n_picks, n_distinct, n_unknown, n_gk, n_def, n_mid, n_fwd, max_per_club, n_captains,
       squad_cost,
       (n_picks = 15 AND n_distinct = 15 AND n_unknown = 0 AND n_gk = 2 AND n_def = 5 AND n_mid = 5 AND n_fwd = 3
        AND coalesce(max_per_club <= 3, false)) AS squad_ok,
       (xi_gk = 1 AND xi_def >= 3 AND xi_mid >= 2 AND xi_fwd >= 1 AND xi_captains = 1) AS xi_ok
FROM a LEFT JOIN clubs c ON c.entry = a.entry
"""
