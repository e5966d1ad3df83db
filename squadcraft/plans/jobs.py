"""Batch jobs: ingest, training, prediction, optimisation and the weekly run.

Every job writes into a run folder it is given. Steps record a marker when their output is
complete, so a stopped weekly run restarts from the last completed step and reuses the stored
outputs instead of redoing or duplicating them.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadcraft.operators import backtest, calendar, histories, model, requests, selection
from squadcraft.operators.dataset import dataset_from_history, join_dataset
from squadcraft.operators.features import training_table
from squadcraft.operators.snapshots import current_elements, current_players, latest_picks_per_entry, latest_summaries
from squadcraft.plans import store
from squadcraft.sources.exports import read_exports
from squadcraft.sources.landed import League, table_path

OUTCOME_COLUMNS = [
    "request_id", "kind", "status", "squad_ids", "xi_ids", "captain_id", "vice_captain_id",
    "total_predicted_points", "transfers_made", "hit_cost", "budget_used",
]


INGESTED = ("elements", "summaries", "teams", "fixtures")


def freeze(league: League, folder: str, tables: Sequence[str] = INGESTED) -> League:
    """Store the latest landing of every key, so that all later steps see the same input."""
    latest = {"elements": current_elements, "summaries": latest_summaries, "picks": latest_picks_per_entry}
    for name in tables:
        table = league.table(name)
        (latest[name](table) if name in latest else table).write.parquet(table_path(folder, name))
    return League(league.spark, folder)


def run_ingest(league: League, out_dir: str) -> DataFrame:
    """Store the landed tables in normalised form and the dataset; see ``store_league``."""
    return store_league(freeze(league, f"{out_dir}/landed/{store.new_version_name()}"), out_dir)


def store_league(league: League, out_dir: str) -> DataFrame:
    """Store the normalised players, histories, fixtures and clubs, the unparsable stat text and
    a new version of the player-match dataset; return the stored dataset.

    ``league`` is frozen: it holds one summary document per player.
    """
    spark = league.spark
    store.write_version(current_players(league.elements), f"{out_dir}/players")
    entries = histories.explode_entries(league.summaries)
    history_path = store.write_version(histories.typed_entries(entries), f"{out_dir}/histories")
    store.write_version(calendar.normalize_fixtures(league.fixtures), f"{out_dir}/fixtures")
    store.write_version(calendar.normalize_teams(league.teams), f"{out_dir}/teams")
    store.write_version(histories.unparsable_stats(league.summaries), f"{out_dir}/quarantine")
    stored_history = spark.read.parquet(history_path)
    dataset = dataset_from_history(league.elements, stored_history, league.teams, league.fixtures)
    store.write_version(dataset, f"{out_dir}/dataset")
    return store.read_current(spark, f"{out_dir}/dataset")


def dataset_from_exports(spark: SparkSession, root: str, line_breaks: bool = True) -> DataFrame:
    """The player-match dataset from the CSV exports under ``root`` (players, histories, fixtures, clubs)."""
    exports = read_exports(spark, root, line_breaks)
    return join_dataset(exports["players"], exports["histories"], exports["clubs"], exports["fixtures"])


def run_training(dataset: DataFrame, model_dir: str, **params):
    """Fit the points model on the dataset's training rows and store it.

    The training rows are written first (beside the model) and read back, so the boosting
    passes scan stored rows instead of re-running the feature plan, and a lost executor
    recomputes from the stored table.
    """
    spark = dataset.sparkSession
    store.write_version(training_table(dataset), f"{model_dir}_training_rows")
    fitted = model.train_points_model(training_rows(spark, model_dir), **params)
    model.save_points_model(fitted, model_dir)
    return model.load_points_model(model_dir)


def training_rows(spark: SparkSession, model_dir: str) -> DataFrame:
    """The stored rows that the newest model in ``model_dir`` was trained on."""
    return store.read_current(spark, f"{model_dir}_training_rows")


def run_backtest(dataset: DataFrame, out_dir: str, **params) -> DataFrame:
    """Train on all but each league's last gameweeks and forecast those; store the forecasts and an error report.

    One row per held-out match, with the mean points of the training rows as the baseline to beat. The report
    (``<out_dir>/errors``) compares the errors of both per gameweek.
    """
    spark = dataset.sparkSession
    past, future = backtest.split_in_time(dataset)
    fitted = run_training(past, f"{out_dir}/model", **params)
    baseline = training_rows(spark, f"{out_dir}/model").agg(F.avg(model.LABEL)).first()[0]
    forecasts = model.predict(fitted, backtest.held_out_frame(past, future), ["player_id", "fixture_id", "gameweek", "total_points"])
    store.write_version(forecasts.withColumn("baseline_points", F.lit(baseline).cast("double")), f"{out_dir}/forecasts")
    stored = store.read_current(spark, f"{out_dir}/forecasts")
    store.write_version(backtest.error_report(stored), f"{out_dir}/errors")
    return stored


class Setting(NamedTuple):
    """One candidate setting of the points model."""

    rounds: int
    learning_rate: float
    tree_size: int


#: The default setting first; the others change one or two things at a time.
SETTINGS = (Setting(100, 0.1, 5), Setting(50, 0.1, 5), Setting(50, 0.2, 5), Setting(25, 0.2, 5), Setting(50, 0.1, 3), Setting(25, 0.1, 3))


FITS_AT_ONCE = 3


def run_tuning(dataset: DataFrame, out_dir: str, settings: Sequence[Setting] = SETTINGS) -> DataFrame:
    """Compare settings on each league's last gameweeks, then train the best one on all rows and store it.

    One row per setting with its mean squared error on the held-out matches, and that of always forecasting the
    mean of the training rows. Settings that differ in their rounds alone share one fit, since boosting adds trees
    one by one. The chosen model lies in ``<out_dir>/model``.
    """
    spark = dataset.sparkSession
    past, future = backtest.split_in_time(dataset)
    store.write_version(training_table(past), f"{out_dir}/training_rows")
    store.write_version(backtest.held_out_frame(past, future), f"{out_dir}/held_out")
    rows, held_out = (store.read_current(spark, f"{out_dir}/{name}") for name in ("training_rows", "held_out"))

    def compare(rate: float, size: int) -> dict[Setting, float]:
        wanted = [s for s in settings if s[1:] == (rate, size)]
        fitted = model.train_points_model(rows, max_iter=max(s.rounds for s in wanted), step_size=rate, max_depth=size)
        by_round = model.errors_by_round(fitted, held_out)
        return {s: by_round[s.rounds - 1] for s in wanted}

    # A fit is a long chain of short passes; side by side, the fits fill each other's waits.
    errors: dict[Setting, float] = {}
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        for found in [pool.submit(inheritable_thread_target(spark)(compare), *kind) for kind in dict.fromkeys(s[1:] for s in settings)]:
            errors |= found.result()
    mean = rows.agg(F.avg(model.LABEL)).first()[0]
    baseline = held_out.agg(F.avg((F.col(model.LABEL) - F.lit(mean)) ** 2)).first()[0]
    best = min(settings, key=errors.__getitem__)
    run_training(dataset, f"{out_dir}/model", max_iter=best.rounds, step_size=best.learning_rate, max_depth=best.tree_size)
    table = [(i, *s, errors[s], baseline, s == best) for i, s in enumerate(settings, 1)]
    report = spark.createDataFrame(table, "candidate_id BIGINT, rounds BIGINT, learning_rate DOUBLE, tree_size BIGINT, error DOUBLE, "
                                          "baseline_error DOUBLE, chosen BOOLEAN")
    store.write_version(report, f"{out_dir}/settings")
    return store.read_current(spark, f"{out_dir}/settings")


def run_prediction(spark: SparkSession, fitted, dataset: DataFrame, league: League, out_dir: str) -> DataFrame | None:
    """Score upcoming fixtures and store the predictions; nothing is written when there are none."""
    if calendar.upcoming_player_fixtures(league.elements, league.fixtures).isEmpty():
        return None
    scoring = model.scoring_frame(dataset, league.elements, league.fixtures)
    path = store.write_version(model.predict_upcoming_points(fitted, scoring), f"{out_dir}/predictions")
    return spark.read.parquet(path)


def forecasts_from_predictions(predictions: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Predictions in forecast layout (with the fixture's league)."""
    leagues = fixtures.select(F.col("id").alias("fixture_id"), "league_id")
    return predictions.join(leagues, "fixture_id").select(
        "player_id", "fixture_id", "player_name", "gameweek", "was_home", "league_id", "predicted_points")


def fresh_problems(scenarios: DataFrame) -> DataFrame:
    return requests.fresh_requests(scenarios).select(
        "request_id", "league_id", "horizon", "discount", "budget", F.lit("fresh").alias("mode"),
        F.lit(None).cast("bigint").alias("free_transfers"), F.lit(None).cast("array<bigint>").alias("owned_ids"))


def transfer_problems(asks: DataFrame, budgets: DataFrame) -> DataFrame:
    """Transfer problems of valid squad requests, with the budget the owned squad frees."""
    valid = asks.where(F.col("status").isNull())
    return valid.join(budgets.select("request_id", F.col("budget")), "request_id").select(
        "request_id", "league_id", "horizon", "discount", "budget", F.lit("transfer").alias("mode"),
        "free_transfers", "owned_ids")


def best_fresh_squads(scenarios: DataFrame, forecasts: DataFrame, elements: DataFrame) -> DataFrame:
    out = selection.solve_problems(fresh_problems(scenarios), forecasts, elements, ["request_id"])
    return out.select("request_id", "status", "squad_ids", "xi_ids", "captain_id", "vice_captain_id",
                      "total_predicted_points")


def best_transfers(scenarios: DataFrame, picks: DataFrame, forecasts: DataFrame, elements: DataFrame) -> DataFrame:
    asks = requests.squad_requests(scenarios, picks)
    pool_rows = requests.player_rows(forecasts, elements, asks.where(F.col("status").isNull()))
    budgets = requests.transfer_budget(pool_rows, asks)
    solved = selection.solve_problems(transfer_problems(asks, budgets), forecasts, elements, ["request_id"])
    invalid = asks.where(F.col("status").isNotNull()).select("request_id", "status")
    cols = ["squad_ids", "xi_ids", "captain_id", "vice_captain_id", "total_predicted_points",
            "transfers_made", "hit_cost"]
    valid = solved.join(budgets.select("request_id", F.col("budget").alias("budget_used")), "request_id")
    filler = [F.lit(None).cast(t).alias(c) for c, t in zip(
        cols + ["budget_used"],
        ["array<bigint>", "array<bigint>", "bigint", "bigint", "double", "bigint", "bigint", "bigint"])]
    return valid.select("request_id", "status", *cols, "budget_used").unionByName(
        invalid.select("request_id", "status", *filler))


def optimise_requests(scenarios: DataFrame, picks: DataFrame, forecasts: DataFrame, elements: DataFrame) -> DataFrame:
    """Every request answered: a fresh squad, or the best transfers from its current squad."""
    fresh = best_fresh_squads(scenarios, forecasts, elements).select(
        "request_id", F.lit("fresh").alias("kind"), "status", "squad_ids", "xi_ids", "captain_id",
        "vice_captain_id", "total_predicted_points", F.lit(0).cast("bigint").alias("transfers_made"),
        F.lit(0).cast("bigint").alias("hit_cost"), F.lit(None).cast("bigint").alias("budget_used"))
    moves = best_transfers(scenarios, picks, forecasts, elements).select(
        "request_id", F.lit("transfer").alias("kind"), "status", "squad_ids", "xi_ids", "captain_id",
        "vice_captain_id", "total_predicted_points", "transfers_made", "hit_cost", "budget_used")
    return fresh.unionByName(moves).select(*OUTCOME_COLUMNS)


class StopRequested(RuntimeError):
    """Raised to stop a weekly run after a given step (used to exercise restarts)."""


WEEKLY_STEPS = ("ingest", "train", "predict", "optimise")


def weekly_run(league: League, run_dir: str, stop_after: str | None = None, **train_params) -> DataFrame:
    """Ingest, train, predict and optimise every request; resumable from ``run_dir``.

    Each completed step leaves ``_steps/<name>.done``; on restart the step's stored output is
    read instead of being recomputed. All steps work on the landings that the ingest step found, also
    when newer ones arrive before a restart. With no upcoming fixtures the run stops after predicting
    and returns no recommendations.
    """
    spark = league.spark
    marks = f"{run_dir}/_steps"

    def done(step):
        return store.exists(spark, f"{marks}/{step}.done")

    def finish(step, text=""):
        store.touch(spark, f"{marks}/{step}.done", text)
        if stop_after == step:
            raise StopRequested(step)

    if done("ingest"):
        league = League(spark, store.read_text(spark, f"{marks}/ingest.done"))
        dataset = store.read_current(spark, f"{run_dir}/dataset")
    else:
        landed = f"{run_dir}/landed/{store.new_version_name()}"
        league = freeze(league, landed, (*INGESTED, "picks", "scenarios"))
        dataset = store_league(league, run_dir)
        finish("ingest", landed)

    model_dir = f"{run_dir}/model"
    if done("train"):
        fitted = model.load_points_model(model_dir)
    else:
        fitted = run_training(dataset, model_dir, **train_params)
        finish("train")

    if done("predict"):
        has_rows = store.read_text(spark, f"{marks}/predict.done") == "rows"
        predictions = store.read_current(spark, f"{run_dir}/predictions") if has_rows else None
    else:
        predictions = run_prediction(spark, fitted, dataset, league, run_dir)
        finish("predict", "rows" if predictions is not None else "empty")

    if predictions is None:
        empty = spark.createDataFrame([], schema=_outcome_schema())
        return empty

    if done("optimise"):
        return store.read_current(spark, f"{run_dir}/recommendations")
    forecasts = forecasts_from_predictions(predictions, league.fixtures)
    outcome = optimise_requests(league.scenarios, league.picks, forecasts, league.elements)
    store.write_version(outcome, f"{run_dir}/recommendations")
    finish("optimise")
    return store.read_current(spark, f"{run_dir}/recommendations")


def _outcome_schema() -> str:
    return (
        "request_id BIGINT, kind STRING, status STRING, squad_ids ARRAY<BIGINT>, xi_ids ARRAY<BIGINT>, "
        "captain_id BIGINT, vice_captain_id BIGINT, total_predicted_points DOUBLE, transfers_made BIGINT, "
        "hit_cost BIGINT, budget_used BIGINT"
    )
