"""Named queries over a folder of landed tables: each takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Jobs that store results write into a
fresh run folder under the session's ``spark.checkpoint.dir`` and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadcraft.operators import (
    audits, calendar, features, forecasts, histories, lineups, managers, model, requests, rolling, season, selection,
)
from squadcraft.operators.dataset import as_played, build_dataset
from squadcraft.operators.snapshots import current_players as _current_players
from squadcraft.operators.snapshots import latest_picks_per_entry
from squadcraft.operators import snapshots as snapshot_ops
from squadcraft.plans import history_store, incremental, jobs, store
from squadcraft.streaming import jobs as streams
from squadcraft.session import checkpoint_root, new_run_dir, table_dir
from squadcraft.sources.landed import League

# Budgets and horizons of the what-if grid.
SWEEP_BUDGETS = (900, 1000, 1100)
SWEEP_HORIZONS = (1, 5, 8)

MATCHES_PER_SEASON = 38


def _league(spark: SparkSession, root: str) -> League:
    return League(spark, root)


def _dataset(lg: League, columns: list[str]) -> DataFrame:
    return build_dataset(lg.elements, lg.summaries, lg.teams, lg.fixtures, columns)


def _player_matches(lg: League, columns: list[str]) -> DataFrame:
    """The dataset for windows over each player's matches, in tasks whose size doesn't grow with the leagues."""
    most = lg.summaries.count() * MATCHES_PER_SEASON
    return build_dataset(lg.elements, lg.summaries, lg.teams, lg.fixtures, columns, rolling.window_tasks(lg.spark, most))


def _shared_dataset(lg: League, columns: list[str] = features.FEATURE_INPUTS) -> DataFrame:
    """The dataset for queries that read it several times, stored in the shared folder."""
    return store.keep(_dataset(lg, columns))


def _forecasts(lg: League) -> DataFrame:
    return forecasts.stand_in_forecasts(lg.elements, lg.summaries, lg.fixtures)


# --- calendar -----------------------------------------------------------------------------

def upcoming_fixtures(spark, root):
    return calendar.upcoming_fixtures(_league(spark, root).fixtures)


def fixture_sides(spark, root):
    return calendar.fixture_sides(_league(spark, root).fixtures)


def upcoming_player_fixtures(spark, root):
    lg = _league(spark, root)
    return calendar.upcoming_player_fixtures(lg.elements, lg.fixtures)


def blank_double_gameweeks(spark, root):
    lg = _league(spark, root)
    return calendar.blank_double_gameweeks(lg.teams, lg.fixtures)


def next_gameweek(spark, root):
    return calendar.next_gameweek(_league(spark, root).fixtures)


def current_gameweek(spark, root):
    return calendar.current_gameweek(_league(spark, root).bootstrap)


def flatten_calendar(spark, root):
    return calendar.flatten_calendar(_league(spark, root).bootstrap)


def fixture_ticker(spark, root):
    lg = _league(spark, root)
    return calendar.fixture_ticker(lg.teams, lg.fixtures)


def normalize_fixtures(spark, root):
    out = new_run_dir(spark, "normalize_fixtures")
    store.write_version(calendar.normalize_fixtures(_league(spark, root).fixtures), f"{out}/fixtures")
    return store.read_current(spark, f"{out}/fixtures")


def normalize_teams(spark, root):
    out = new_run_dir(spark, "normalize_teams")
    store.write_version(calendar.normalize_teams(_league(spark, root).teams), f"{out}/teams")
    return store.read_current(spark, f"{out}/teams")


# --- ingest ---------------------------------------------------------------------------------

def current_players(spark, root):
    return _current_players(_league(spark, root).elements)


def price_moves(spark, root):
    return snapshot_ops.price_moves(_league(spark, root).elements)


def flatten_histories(spark, root):
    out = new_run_dir(spark, "flatten_histories")
    store.write_version(histories.flatten_histories(_league(spark, root).summaries), f"{out}/histories")
    return store.read_current(spark, f"{out}/histories")


def quarantine_unparsable_stats(spark, root):
    out = new_run_dir(spark, "quarantine")
    store.write_version(histories.quarantine_unparsable_stats(_league(spark, root).summaries), f"{out}/quarantine")
    return store.read_current(spark, f"{out}/quarantine")


def fetch_league_data(spark, root):
    return jobs.run_ingest(_league(spark, root), table_dir(spark, "ingest", root))


def dataset_as_played(spark, root):
    """The player-match dataset with every player's club and price at the time of the match."""
    lg = _league(spark, root)
    return as_played(build_dataset(lg.elements, lg.summaries, lg.teams, lg.fixtures), lg.teams)


def league_counts(spark, root):
    return audits.league_counts(_league(spark, root).elements)


def landing_dedup_report(spark, root):
    lg = _league(spark, root)
    return audits.landing_dedup_report(
        {"elements": lg.elements, "summaries": lg.summaries, "bootstrap": lg.bootstrap, "picks": lg.picks})


def referential_audit(spark, root):
    lg = _league(spark, root)
    return audits.referential_audit(lg.elements, lg.teams, lg.fixtures, lg.summaries, lg.picks)


# --- features -------------------------------------------------------------------------------

def player_rolling_form(spark, root):
    return features.player_form(_player_matches(_league(spark, root), features.PLAYER_INPUTS))


def player_venue_form(spark, root):
    return features.player_venue_form(_player_matches(_league(spark, root), features.PLAYER_INPUTS))


def lagged_player_form(spark, root):
    return features.lagged_player_form(_player_matches(_league(spark, root), features.PLAYER_INPUTS))


def custom_rolling_form(spark, root):
    ds = _player_matches(_league(spark, root), ["player_id", "fixture_id", "gameweek", "minutes", "total_points"])
    return rolling.rolling_form(ds, ["player_id"], 3, ["minutes", "total_points"], "",
                                keep=["player_id", "fixture_id", "gameweek"])


def team_match_rollup(spark, root):
    return features.team_match_rollup(_dataset(_league(spark, root), features.CLUB_INPUTS)).select(
        "team_id", "gameweek", "was_home", "expected_goals", "expected_goals_conceded", "goals_scored",
        "goals_conceded", "team_code")


def team_position_rollup(spark, root):
    return features.team_position_rollup(_dataset(_league(spark, root), [*features.CLUB_INPUTS, "element_type"])).select(
        "team_id", "gameweek", "was_home", "element_type", "expected_goals", "expected_goals_conceded",
        "goals_scored", "goals_conceded", "team_code")


def team_form(spark, root):
    return features.team_form(features.team_match_rollup(_dataset(_league(spark, root), features.CLUB_INPUTS)))


def team_venue_form(spark, root):
    return features.team_venue_form(features.team_match_rollup(_dataset(_league(spark, root), features.CLUB_INPUTS)))


def team_position_form(spark, root):
    return features.team_position_form(features.team_position_rollup(_dataset(_league(spark, root), [*features.CLUB_INPUTS, "element_type"])))


def own_team_form(spark, root):
    return features.own_team_form(_shared_dataset(_league(spark, root), [*features.CLUB_INPUTS, "player_id", "fixture_id"]))


def player_fixture_difficulty(spark, root):
    return features.player_fixture_difficulty(_dataset(
        _league(spark, root), ["player_id", "fixture_id", "was_home", "team_h_difficulty", "team_a_difficulty"]))


def model_feature_list(spark, root):
    """The stored feature order, read from a stored model; one boosting round is enough for that."""
    run = new_run_dir(spark, "feature_list")
    fitted = jobs.run_training(_shared_dataset(_league(spark, root)), f"{run}/model", max_iter=1)
    names = model.stored_feature_names(fitted)
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position BIGINT, feature STRING")


def feature_table(spark, root):
    """Every player match with its 52 rolling features: player, venue, own club and opponent form."""
    return features.feature_table(_shared_dataset(_league(spark, root)))


def training_table(spark, root):
    """The rows the points model is trained on: ids, label and the 58 features."""
    return features.training_table(_shared_dataset(_league(spark, root)))


def scoring_frame(spark, root):
    """One row per current player and upcoming fixture with the features the model scores."""
    lg = _league(spark, root)
    return model.scoring_frame(_shared_dataset(lg), lg.elements, lg.fixtures)


# --- model ----------------------------------------------------------------------------------

def train_points_model(spark, root):
    """Fit, store and reload the model; score the training rows with the reloaded model."""
    lg = _league(spark, root)
    run = new_run_dir(spark, "train")
    fitted = jobs.run_training(_shared_dataset(lg), f"{run}/model")
    return model.predict(fitted, jobs.training_rows(spark, f"{run}/model"), ["player_id", "fixture_id", "total_points"])


def predict_upcoming_points(spark, root):
    """Train and store a model, then score upcoming fixtures with the stored model."""
    lg = _league(spark, root)
    run = new_run_dir(spark, "predict")
    dataset = _shared_dataset(lg)
    jobs.run_training(dataset, f"{run}/model")
    fitted = model.load_points_model(f"{run}/model")
    stored = jobs.run_prediction(spark, fitted, dataset, lg, run)
    if stored is None:
        return spark.createDataFrame([], "player_id BIGINT, player_name STRING, gameweek BIGINT, "
                                         "fixture_id BIGINT, was_home BOOLEAN, opponent_team BIGINT, "
                                         "predicted_points DOUBLE")
    return stored


def backtest_points_model(spark, root):
    """Forecasts of each league's last five gameweeks by a model that knows only the matches before them."""
    return jobs.run_backtest(_shared_dataset(_league(spark, root)), new_run_dir(spark, "backtest"))


def tune_points_model(spark, root):
    """Compare settings of the points model on held-out gameweeks, and store the best one trained on all rows."""
    return jobs.run_tuning(_shared_dataset(_league(spark, root)), new_run_dir(spark, "tuning"))


# --- forecasts and pools ----------------------------------------------------------------------

def stand_in_forecasts(spark, root):
    return _forecasts(_league(spark, root))


def discounted_forecasts(spark, root):
    return forecasts.discounted_forecasts(_forecasts(_league(spark, root)))


def player_pool(spark, root):
    lg = _league(spark, root)
    return forecasts.player_pool(_forecasts(lg), lg.elements)


def pool_rankings(spark, root):
    lg = _league(spark, root)
    return forecasts.pool_rankings(forecasts.player_pool(_forecasts(lg), lg.elements))


# --- managers -------------------------------------------------------------------------------

def flatten_picks(spark, root):
    return managers.flatten_picks(_league(spark, root).picks)


def manager_state(spark, root):
    return managers.manager_state(_league(spark, root).picks)


def free_transfer_estimate(spark, root):
    return managers.free_transfer_estimate(_league(spark, root).picks)


def squad_changes(spark, root):
    return managers.squad_changes(_league(spark, root).picks)


def show_current_team(spark, root):
    lg = _league(spark, root)
    return managers.show_current_team(lg.picks, lg.elements)


def squad_rule_audit(spark, root):
    lg = _league(spark, root)
    return managers.squad_rule_audit(lg.picks, lg.elements)


def lineup_review(spark, root):
    """Every manager's line-ups by the players' actual points, beside the best the same squad allowed."""
    lg = _league(spark, root)
    return lineups.lineup_review(lg.picks, lg.elements, lg.summaries)


def effective_ownership(spark, root):
    """How much of each league owns, starts and captains each player per gameweek."""
    return lineups.effective_ownership(_league(spark, root).picks)


# --- requests -------------------------------------------------------------------------------

def parse_scenario_squads(spark, root):
    """Parse request squads and store the rejected requests with their reason."""
    parsed = requests.parse_scenario_squads(_league(spark, root).scenarios)
    out = new_run_dir(spark, "requests")
    store.write_version(parsed.where(~F.col("valid")), f"{out}/rejected")
    return parsed


def _asks(lg: League):
    asks = requests.squad_requests(lg.scenarios, lg.picks)
    rows = requests.request_pools(_forecasts(lg), lg.elements, asks.where(F.col("status").isNull()))
    return asks, rows


def _owned(lg: League):
    asks = requests.squad_requests(lg.scenarios, lg.picks)
    return asks, requests.player_rows(_forecasts(lg), lg.elements, asks.where(F.col("status").isNull()))


def transfer_budget(spark, root):
    asks, rows = _owned(_league(spark, root))
    return requests.transfer_budget(rows, asks)


def pool_ownership(spark, root):
    asks, rows = _asks(_league(spark, root))
    return requests.pool_ownership(rows, asks)


def unpriced_owned_players(spark, root):
    asks, rows = _owned(_league(spark, root))
    return requests.unpriced_owned_players(rows, asks)


# --- selection ------------------------------------------------------------------------------

def best_fresh_squad(spark, root):
    lg = _league(spark, root)
    return jobs.best_fresh_squads(lg.scenarios, _forecasts(lg), lg.elements)


def best_transfers(spark, root):
    lg = _league(spark, root)
    return jobs.best_transfers(lg.scenarios, lg.picks, _forecasts(lg), lg.elements)


def league_best_squads(spark, root):
    """The default fresh-squad problem (budget 1000, horizon 5, discount 0.9) for every league."""
    lg = _league(spark, root)
    fc = _forecasts(lg)
    problems = fc.select("league_id").distinct().select(
        "league_id", F.lit(5).cast("bigint").alias("horizon"), F.lit(0.9).alias("discount"),
        F.lit(1000).cast("bigint").alias("budget"), F.lit("fresh").alias("mode"),
        F.lit(None).cast("bigint").alias("free_transfers"), F.lit(None).cast("array<bigint>").alias("owned_ids"))
    out = selection.solve_problems(problems, fc, lg.elements, ["league_id"])
    return out.select("league_id", "status", "squad_ids", "xi_ids", "captain_id", "vice_captain_id",
                      "total_predicted_points")


def what_if_sweep(spark, root):
    """Best fresh-squad value per league over a grid of budgets and horizons, in one job."""
    lg = _league(spark, root)
    fc = _forecasts(lg)
    grid = F.array(*[F.struct(F.lit(b).cast("bigint").alias("budget"), F.lit(h).cast("bigint").alias("horizon"))
                     for b in SWEEP_BUDGETS for h in SWEEP_HORIZONS])
    problems = fc.select("league_id").distinct().select("league_id", F.inline(grid)).select(
        "league_id", "horizon", F.lit(0.9).alias("discount"), "budget", F.lit("fresh").alias("mode"),
        F.lit(None).cast("bigint").alias("free_transfers"), F.lit(None).cast("array<bigint>").alias("owned_ids"))
    out = selection.solve_problems(problems, fc, lg.elements, ["league_id", "budget", "horizon"])
    return out.select("league_id", "budget", "horizon", "status",
                      F.col("total_predicted_points").alias("best_value"))


def all_managers_transfers(spark, root):
    """Best transfers for every manager from the latest picks with an entry history."""
    lg = _league(spark, root)
    fc = _forecasts(lg)
    latest = latest_picks_per_entry(lg.picks.where(F.col("entry_history").isNotNull()))
    asks = latest.select(
        F.col("entry").alias("request_id"), "league_id", F.lit(5).cast("bigint").alias("horizon"),
        F.lit(0.9).alias("discount"),
        F.array_distinct(F.transform("picks", lambda p: p["element"])).alias("owned_ids"),
        F.col("entry_history.bank").alias("bank"),
        managers.estimated_free_transfers(F.col("entry_history.event_transfers")).alias("free_transfers"),
        F.lit(None).cast("string").alias("status"),
    )
    rows = requests.player_rows(fc, lg.elements, asks)
    budgets = requests.transfer_budget(rows, asks)
    solved = selection.solve_problems(jobs.transfer_problems(asks, budgets), fc, lg.elements, ["request_id"])
    return solved.join(budgets.select("request_id", F.col("budget").alias("budget_used")), "request_id").select(
        F.col("request_id").alias("entry"), "status", "squad_ids", "captain_id", "total_predicted_points",
        "transfers_made", "hit_cost", "budget_used")


def season_replay(spark, root):
    """Each league's season played through: a first squad, then the best transfers of every gameweek."""
    lg = _league(spark, root)
    columns = ["player_id", "fixture_id", "gameweek", "league_id", "team_id", "element_type", "total_points", "value"]
    return season.season_replay(_shared_dataset(lg, columns), lg.fixtures)


def optimize_squads(spark, root):
    """Every request answered with a fresh squad or the best transfers, on stand-in forecasts."""
    lg = _league(spark, root)
    return jobs.optimise_requests(lg.scenarios, lg.picks, _forecasts(lg), lg.elements)


def recommended_roster(spark, root):
    """Long-form roster of every recommended squad."""
    from squadcraft.operators.rosters import roster_table

    lg = _league(spark, root)
    fc = _forecasts(lg)
    outcome = jobs.optimise_requests(lg.scenarios, lg.picks, fc, lg.elements)
    checkpoint_root(spark)
    outcome = outcome.checkpoint()
    chosen = lg.scenarios.select("request_id", "league_id", "horizon", "discount").join(
        outcome.select("request_id", "squad_ids"), "request_id")
    return roster_table(outcome, requests.player_rows(fc, lg.elements, chosen, "squad_ids"))


# --- weekly run -----------------------------------------------------------------------------

def weekly_run(spark, root):
    return jobs.weekly_run(_league(spark, root), new_run_dir(spark, "weekly"))


def resume_weekly_run(spark, root):
    """Stop a weekly run after training, then restart it from its stored steps."""
    lg = _league(spark, root)
    run = new_run_dir(spark, "weekly")
    try:
        jobs.weekly_run(lg, run, stop_after="train")
    except jobs.StopRequested:
        pass
    return jobs.weekly_run(lg, run)


# --- landings: upserts, streams and incremental refresh --------------------------------------

def upsert_history_landings(spark, root):
    """Apply each landing day's summaries to a stored history table; stop once, then resume."""
    summaries = _league(spark, root).summaries
    run = new_run_dir(spark, "history_upserts")
    days = history_store.landing_days(summaries)
    day = F.to_date("fetched_at")
    for i, d in enumerate(days):
        history_store.apply_landing(spark, f"{run}/history", summaries.where(day <= F.lit(d)))
        if i == 0:
            # A restart re-reads everything landed so far; applied landings are skipped.
            history_store.apply_landing(spark, f"{run}/history", summaries.where(day <= F.lit(d)))
    history_store.compact(spark, f"{run}/history")
    return history_store.current_table(spark, f"{run}/history")


def _replay(spark, root, table):
    """A run folder, and the landed files of a table as a pattern a stream can watch."""
    return new_run_dir(spark, f"stream_{table}"), f"{root}/{table}.parquet*"


def stream_history_upserts(spark, root):
    run, landing = _replay(spark, root, "summaries")
    streams.history_upserts(spark, landing, f"{run}/sink", f"{run}/checkpoint")
    # Restarting on the same checkpoint finds nothing new and changes nothing.
    return streams.history_upserts(spark, landing, f"{run}/sink", f"{run}/checkpoint")


def stream_player_form(spark, root):
    run, landing = _replay(spark, root, "summaries")
    streams.player_forms(spark, landing, f"{run}/sink", f"{run}/checkpoint")
    return streams.player_forms(spark, landing, f"{run}/sink", f"{run}/checkpoint")


def stream_manager_state(spark, root):
    run, landing = _replay(spark, root, "picks")
    streams.manager_states(spark, landing, f"{run}/sink", f"{run}/checkpoint")
    return streams.manager_states(spark, landing, f"{run}/sink", f"{run}/checkpoint")


def stream_current_players(spark, root):
    run, landing = _replay(spark, root, "elements")
    return streams.current_player_stream(spark, landing, f"{run}/sink", f"{run}/checkpoint")


def incremental_feature_refresh(spark, root):
    """Build the feature table from all but the last landing day, then refresh with the rest."""
    lg = _league(spark, root)
    folder = new_run_dir(spark, "features")
    day = F.to_date("fetched_at")
    last = lg.summaries.select("fetched_at").unionByName(lg.elements.select("fetched_at")).agg(F.max(day)).first()[0]
    earlier = day < F.lit(last)
    incremental.build(spark, folder, lg.elements.where(earlier), lg.summaries.where(earlier), lg.teams, lg.fixtures)
    incremental.refresh(spark, folder, lg.elements.where(~earlier), lg.summaries.where(~earlier), lg.teams, lg.fixtures)
    return incremental.current_features(spark, folder).select(
        "player_id", "fixture_id", "gameweek", "total_points_rolling_previous_5i_",
        "goals_scored_rolling_previous_5i_team_overall")
