"""Data-quality reports over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadcraft.operators.snapshots import current_elements, latest_summaries
from squadcraft.sources import reference_sql as rs

# Landed document tables: landing key, and the columns whose equality makes two rows copies.
LANDINGS = {
    "elements": (["id"], ["id", "fetched_at"]),
    "summaries": (["element"], ["element", "fetched_at"]),
    "bootstrap": (["league_id"], ["league_id", "fetched_at"]),
    "picks": (["entry", "event"], ["entry", "event", "fetched_at"]),
}


def _one(df: DataFrame, name: str, alias: str) -> DataFrame:
    return df.agg(F.count("*").alias(alias)).withColumn("table_name", F.lit(name))


def landing_dedup_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per landed table: rows, exact repeats, landing keys and rows superseded by later landings.

    Rows equal in the landing key and ``fetched_at`` are copies of one landing, so distinct
    rows are counted on those columns: an exact count that shuffles a few ids instead of whole
    documents.
    """
    out = None
    for name, (key, alike) in LANDINGS.items():
        df = tables[name]
        stats = (
            _one(df, name, "n_rows")
            .join(_one(df.select(*alike).distinct(), name, "n_distinct"), "table_name")
            .join(_one(df.select(*key).distinct(), name, "n_keys"), "table_name")
        )
        out = stats if out is None else out.unionByName(stats)
    return out.select(
        "table_name", "n_rows", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"), "n_keys",
        (F.col("n_distinct") - F.col("n_keys")).alias("n_superseded"),
    )


def _check(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count("*").cast("bigint").alias("failures")).select(F.lit(name).alias("check"), "failures")


def referential_audit(elements: DataFrame, teams: DataFrame, fixtures: DataFrame, summaries: DataFrame,
                      picks: DataFrame) -> DataFrame:
    """Counts of ids that do not resolve across the landed tables, one row per named check."""
    cur = current_elements(elements, ["team", "team_code"]).select("id", "team", "team_code")
    ids = teams.select(F.col("id").alias("team_id"))
    codes = teams.select(F.col("code").alias("code"))
    by_id = teams.select(F.col("id").alias("id_club"), F.col("id").alias("team"))
    by_code = teams.select(F.col("id").alias("code_club"), F.col("code").alias("team_code"))
    pair = cur.join(by_id, "team").join(by_code, "team_code").where(F.col("id_club") != F.col("code_club"))
    fx = fixtures.select("id", "team_h", "team_a")
    fx = (
        fx.join(ids.withColumnRenamed("team_id", "team_h").withColumn("h_ok", F.lit(True)), "team_h", "left")
        .join(ids.withColumnRenamed("team_id", "team_a").withColumn("a_ok", F.lit(True)), "team_a", "left")
        .where(F.col("h_ok").isNull() | F.col("a_ok").isNull())
    )
    entries = latest_summaries(summaries, ["element", "fixture"]).select(F.inline("history")).distinct()
    fixture_ids = fixtures.select(F.col("id").alias("fixture"))
    known = elements.select(F.col("id").alias("element")).distinct()
    pick_rows = picks.select("entry", "event", F.explode("picks.element").alias("element")).distinct()
    sizes = picks.select("entry", "event", "fetched_at", F.size("picks").alias("n")).distinct()
    checks = [
        _check(cur.join(ids.withColumnRenamed("team_id", "team"), "team", "left_anti"), "elements_team"),
        _check(cur.join(codes.withColumnRenamed("code", "team_code"), "team_code", "left_anti"), "elements_team_code"),
        _check(pair, "elements_club_pair"),
        _check(fx, "fixtures_team"),
        _check(entries.join(fixture_ids, "fixture", "left_anti"), "history_fixture"),
        _check(summaries.select("element").distinct().join(known, "element", "left_anti"), "history_element"),
        _check(pick_rows.join(known, "element", "left_anti"), "picks_element"),
        _check(sizes.where(F.col("n") != 15), "picks_size"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def league_counts(elements: DataFrame) -> DataFrame:
    """Distinct players and clubs per league among current player rows."""
    return current_elements(elements, ["team", "league_id"]).groupBy("league_id").agg(
        F.count_distinct("id").alias("n_players"), F.count_distinct("team").alias("n_clubs"))


# --- reference SQL (DuckDB) -------------------------------------------------------------------

LANDING_DEDUP_REPORT_SQL = """
SELECT 'elements' AS table_name, count(*) AS n_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM elements)) AS n_repeats,
       count(DISTINCT id) AS n_keys, (SELECT count(*) FROM (SELECT DISTINCT * FROM elements)) - count(DISTINCT id) AS n_superseded FROM elements
UNION ALL
SELECT 'summaries', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT element, fetched_at FROM summaries)),
       count(DISTINCT element), (SELECT count(*) FROM (SELECT DISTINCT element, fetched_at FROM summaries)) - count(DISTINCT element) FROM summaries
UNION ALL
SELECT 'bootstrap', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT league_id, fetched_at FROM bootstrap)),
       count(DISTINCT league_id), (SELECT count(*) FROM (SELECT DISTINCT league_id, fetched_at FROM bootstrap)) - count(DISTINCT league_id) FROM bootstrap
UNION ALL
SELECT 'picks', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT entry, event, fetched_at FROM picks)),
       (SELECT count(*) FROM (SELECT DISTINCT entry, event FROM picks)),
       (SELECT count(*) FROM (SELECT DISTINCT entry, event, fetched_at FROM picks)) - (SELECT count(*) FROM (SELECT DISTINCT entry, event FROM picks)) FROM picks
"""

REFERENTIAL_AUDIT_SQL = f"""
WITH {rs.CUR_EL}, {rs.LAT_SU}, {rs.RAW_ENT}
SELECT 'elements_team' AS "check", (SELECT count(*) FROM cur_el WHERE team NOT IN (SELECT id FROM teams)) AS failures
UNION ALL SELECT 'elements_team_code', (SELECT count(*) FROM cur_el WHERE team_code NOT IN (SELECT code FROM teams))
UNION ALL SELECT 'elements_club_pair', (SELECT count(*) FROM cur_el e JOIN teams a ON a.id = e.team
                                        JOIN teams b ON b.code = e.team_code WHERE a.id <> b.id)
UNION ALL SELECT 'fixtures_team', (SELECT count(*) FROM fixtures WHERE team_h NOT IN (SELECT id FROM teams)
                                   OR team_a NOT IN (SELECT id FROM teams))
UNION ALL SELECT 'history_fixture', (SELECT count(*) FROM (SELECT DISTINCT element, fixture FROM raw_ent)
                                     WHERE fixture NOT IN (SELECT id FROM fixtures))
UNION ALL SELECT 'history_element', (SELECT count(*) FROM (SELECT DISTINCT element FROM summaries)
                                     WHERE element NOT IN (SELECT id FROM elements))
UNION ALL SELECT 'picks_element', (SELECT count(*) FROM (SELECT DISTINCT entry, event, unnest(list_transform(picks, lambda p: p.element)) AS element FROM picks)
                                   WHERE element NOT IN (SELECT id FROM elements))
UNION ALL SELECT 'picks_size', (SELECT count(*) FROM (SELECT DISTINCT entry, event, fetched_at, len(picks) AS n FROM picks) WHERE n <> 15)
"""

LEAGUE_COUNTS_SQL = f"""
WITH {rs.CUR_EL}
SELECT league_id, count(DISTINCT id) AS n_players, count(DISTINCT team) AS n_clubs FROM cur_el GROUP BY league_id
"""
