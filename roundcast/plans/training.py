"""Queries that fit, tune, inspect and apply win models."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundcast.analytics.rounds import build_state_timeline
from roundcast.evaluation.metrics import CONFUSION_COLUMNS, build_metrics_table
from roundcast.extraction.incremental import FeatureStore
from roundcast.extraction.kills import match_dataset
from roundcast.learning import (
    experiments,
    explanation,
    inspection,
    jobs,
    logistic,
    promotion,
    tuning,
)
from roundcast.learning.encoding import LABEL
from roundcast.learning.model import WinModel
from roundcast.learning.training import Holdout, tune_and_compare
from roundcast.sources.feature_csv import write_feature_csv
from roundcast.sources.scratch import new_scratch_path, stage
from roundcast.sources.tables import Telemetry, read_kills, write_table


def _saved_baseline(spark: SparkSession, folder: str) -> str:
    """Fit the untuned baseline model on all stored kills, save it and return its path."""
    model_path = new_scratch_path(spark, "model")
    WinModel.fit(read_kills(spark, folder)).save(model_path)
    return model_path


def train_baseline_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the baseline model on 80% of the kills and score the full dataset."""
    holdout = Holdout.of(read_kills(spark, folder))
    trained = holdout.train()
    trained.log_report("baseline")
    write_table(build_metrics_table(trained.summary), new_scratch_path(spark, "report"))
    scored = trained.model.score(holdout.rows)
    return scored.select("row_id", "split", LABEL, "probability", "prediction")


def train_tuned_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run the training job: tune, refit, save and validate a model against the baseline."""
    csv_path = new_scratch_path(spark, "feature-csv")
    write_feature_csv(read_kills(spark, folder), csv_path)
    summary = jobs.train_tuned(
        spark, csv_path, new_scratch_path(spark, "model")
    ).summary()
    n_validation = F.col("n_rows").alias("n_validation")
    return summary.select(
        "model",
        "n_train",
        n_validation,
        *CONFUSION_COLUMNS,
        "f1",
        "balanced_accuracy",
        "auc",
    )


def matches_to_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run extraction and training end to end; return one row of dataset and model metrics."""
    run_path = new_scratch_path(spark, "run")
    trained = jobs.extract_and_train(
        spark, folder, f"{run_path}/features", f"{run_path}/model"
    )
    metrics = trained.summary.first()
    return trained.holdout.rows.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("demo_file").alias("n_files"),
        F.sum(LABEL).alias("n_t_won"),
        F.lit(metrics.n_rows).cast("bigint").alias("n_validation"),
        *(
            F.lit(metrics[name]).cast("bigint").alias(name)
            for name in CONFUSION_COLUMNS
        ),
        F.lit(metrics.auc).cast("double").alias("auc"),
    )


def score_new_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the win probability at each newly decoded kill using a saved model."""
    model_path = _saved_baseline(spark, folder)
    return jobs.score_matches(
        spark, folder, model_path, new_scratch_path(spark, "scores")
    ).select(
        "demo_file",
        "tick",
        "round",
        "attacker_name",
        "user_name",
        "attacker_team_name",
        "attacker_alive_count",
        "user_alive_count",
        LABEL,
        "probability",
        "prediction",
    )


def evaluate_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a saved model's per-class metrics, AUC and log loss on the newly decoded kills."""
    kills = match_dataset(Telemetry.read(spark, folder))
    return jobs.evaluate_saved_model(_saved_baseline(spark, folder), kills)


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's contribution to the log odds of a T win, per kill."""
    kills = read_kills(spark, folder)
    contributions = explanation.explain(_saved_baseline(spark, folder), kills)
    return contributions.drop(*set(kills.columns) - {"row_id", LABEL})


def retrain_and_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain with the new matches and compare against the current model on the latest ones."""
    store = FeatureStore(spark, new_scratch_path(spark, "feature-store"))
    # Run extraction concurrently to use the cores left idle between short training iterations.
    with ThreadPoolExecutor(1) as pool:
        update_store = inheritable_thread_target(spark)(store.catch_up)
        extraction_future = pool.submit(update_store, Telemetry.read(spark, folder))
        model_path = _saved_baseline(spark, folder)
        kills = read_kills(spark, folder)
        extraction_future.result()
    return promotion.retrain_and_promote(model_path, kills, store).selectExpr(
        "model",
        "n_train",
        "n_rows n_validation",
        "tp + fn n_t_won",
        "auc",
        "log_loss",
        "in_use",
    )


def train_on_chosen_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the game state at each recorded tick and return win-probability curves per round."""
    telemetry = Telemetry.read(spark, folder)
    timeline = build_state_timeline(telemetry)
    return experiments.predict_win_curves(timeline, telemetry.headers).select(
        *timeline.drop(LABEL).columns, "map_code", LABEL, "split", "probability"
    )


def tune_with_validation_set(spark: SparkSession, folder: str) -> DataFrame:
    """Tune and refit on all stored kills, and validate on the newly decoded ones."""
    new_kills = stage(match_dataset(Telemetry.read(spark, folder)), "features")
    holdout = Holdout.of(read_kills(spark, folder), validation=new_kills)
    comparison = tune_and_compare(holdout, with_baseline=False)
    best = comparison.search.best
    tuned = comparison.models["tuned"]
    tuned.log_report("tuned")
    tuned.save(new_scratch_path(spark, "model"))
    return comparison.summary().select(
        "n_train",
        F.col("n_rows").alias("n_validation"),
        (F.col("tp") + F.col("fn")).alias("n_t_won"),
        F.lit(best.trial.number).alias("best_trial"),
        F.lit(best.score).cast("double").alias("best_score"),
        *CONFUSION_COLUMNS,
        "f1",
        "balanced_accuracy",
        "auc",
    )


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline model's per-fold and mean metrics over five stratified folds."""
    return tuning.CrossValidation(read_kills(spark, folder)).report()


def tune_hyperparameters(spark: SparkSession, folder: str) -> DataFrame:
    """Run a 10-trial random search, scored by balanced accuracy over five folds."""
    cross_validation = tuning.CrossValidation(read_kills(spark, folder))
    return tuning.random_search(cross_validation).table().drop("n_folds")


def adaptive_hyperparameter_search(spark: SparkSession, folder: str) -> DataFrame:
    """Run a 50-trial search scored by log loss, using earlier scores to guide later trials."""
    return tuning.adaptive_search(
        tuning.CrossValidation(read_kills(spark, folder))
    ).table()


def top_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the features by their split count in the baseline model's trees."""
    return inspection.compute_split_importance(spark, _saved_baseline(spark, folder))


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drop in the baseline model's validation AUC when each feature is permuted."""
    holdout = Holdout.of(read_kills(spark, folder))
    return inspection.compute_permutation_importance(
        holdout.train().model, holdout.validation
    )


def boosting_loss_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training and validation log loss after each boosting iteration."""
    holdout = Holdout.of(read_kills(spark, folder))
    return inspection.compute_loss_curve(
        holdout.train().model, holdout.training, holdout.validation
    )


def per_map_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one model per map and score each kill with its map's model."""
    return experiments.predict_per_map(read_kills(spark, folder))


def bomb_site_leak_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much leaking the bomb site before the plant inflates model metrics."""
    return experiments.measure_site_leakage(read_kills(spark, folder))


def split_leak_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much splitting by kill inflates metrics versus by round or by recording."""
    return experiments.measure_split_leakage(read_kills(spark, folder))


def logistic_win_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-map T-win odds ratios for alive players, the bomb plant and the round clock."""
    return logistic.fit_odds_ratios(read_kills(spark, folder))
