"""Shared DuckDB SQL fragments over the landed tables, used to state query results in SQL.

Each fragment is a common table expression; the per-query SQL constants beside each operator
combine them. Tables are expected as views named after the landed tables.
"""

# Text read as a decimal: white space trimmed, a plain decimal number, else null.
def decimal(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST({t} AS DOUBLE) END)"


CUR_EL = "cur_el AS (SELECT * FROM elements QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)"
LAT_SU = ("lat_su AS (SELECT * FROM summaries "
          "QUALIFY row_number() OVER (PARTITION BY element ORDER BY fetched_at DESC) = 1)")
RAW_ENT = ("raw_ent AS (SELECT DISTINCT doc_league, e.* FROM "
           "(SELECT league_id AS doc_league, unnest(history) AS e FROM lat_su))")
TEXT_STATS = ["influence", "creativity", "threat", "ict_index", "expected_goals", "expected_assists",
              "expected_goal_involvements", "expected_goals_conceded"]
HIST = (
    "hist AS (SELECT element AS player_id, fixture AS fixture_id, round AS gameweek, opponent_team, "
    "total_points, was_home, kickoff_time, team_h_score, team_a_score, minutes, goals_scored, assists, "
    "clean_sheets, goals_conceded, own_goals, penalties_saved, penalties_missed, yellow_cards, red_cards, "
    "saves, bonus, bps, "
    + ", ".join(f"{decimal(s)} AS {s}" for s in TEXT_STATS)
    + ", value, transfers_balance, selected, transfers_in, transfers_out, starts, doc_league AS league_id "
    "FROM raw_ent)"
)
UPCOMING = "upc AS (SELECT * FROM fixtures WHERE NOT finished AND event IS NOT NULL)"
SIDES = (
    "sides AS (SELECT id AS fixture_id, event AS gameweek, league_id, team_h AS team_id, team_a AS opponent_team, "
    "true AS was_home, team_h_difficulty AS fixture_difficulty FROM upc UNION ALL "
    "SELECT id, event, league_id, team_a, team_h, false, team_a_difficulty FROM upc)"
)
DATASET = (
    "ds AS (SELECT el.chance_of_playing_next_round, el.chance_of_playing_this_round, el.element_type, "
    "el.first_name, el.second_name, el.id AS player_id, el.now_cost, "
    + decimal("el.selected_by_percent") + " AS selected_by_percent, el.team_code, el.web_name AS player_name, "
    "h.opponent_team, h.total_points, h.was_home, h.kickoff_time, h.team_h_score, h.team_a_score, h.gameweek, "
    "h.minutes, h.goals_scored, h.assists, h.clean_sheets, h.goals_conceded, h.own_goals, h.penalties_saved, "
    "h.penalties_missed, h.yellow_cards, h.red_cards, h.saves, h.bonus, h.bps, h.influence, h.creativity, "
    "h.threat, h.ict_index, h.expected_goals, h.expected_assists, h.expected_goal_involvements, "
    "h.expected_goals_conceded, h.value, h.transfers_balance, h.selected, h.transfers_in, h.transfers_out, "
    "h.fixture_id, t.id AS team_id, t.name AS team_name, t.short_name AS team_name_short, f.team_h, f.team_a, "
    "f.team_h_difficulty, f.team_a_difficulty, el.league_id "
    "FROM hist h JOIN cur_el el ON h.player_id = el.id JOIN teams t ON el.team_code = t.code "
    "JOIN fixtures f ON f.id = h.fixture_id AND f.finished)"
)
DATASET_CTES = ", ".join([CUR_EL, LAT_SU, RAW_ENT, HIST, DATASET])
MEANS = ("means AS (SELECT player_id, avg(total_points) AS pts FROM hist GROUP BY player_id)")
FORECASTS = (
    "fc AS (SELECT el.id AS player_id, s.fixture_id, el.web_name AS player_name, s.gameweek, s.was_home, "
    "s.league_id, m.pts AS predicted_points FROM cur_el el JOIN sides s ON s.team_id = el.team "
    "LEFT JOIN means m ON m.player_id = el.id)"
)
FORECAST_CTES = ", ".join([CUR_EL, LAT_SU, RAW_ENT, HIST, UPCOMING, SIDES, MEANS, FORECASTS])
POOL = (
    "pool AS (SELECT f.league_id, f.player_id, el.web_name AS player_name, "
    "sum(coalesce(f.predicted_points, 0) * pow(0.9, f.gameweek - b.min_gw)) AS predicted_points, "
    "el.now_cost AS cost, el.element_type, el.team AS team_id FROM fc f "
    "JOIN (SELECT league_id, min(gameweek) AS min_gw FROM fc GROUP BY league_id) b ON b.league_id = f.league_id "
    "JOIN cur_el el ON el.id = f.player_id WHERE f.gameweek <= b.min_gw + 4 "
    "GROUP BY f.league_id, f.player_id, el.web_name, el.now_cost, el.element_type, el.team)"
)
