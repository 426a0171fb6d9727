"""Model evaluation queries on the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundcast.evaluation import (
    auc_trend,
    bootstrap,
    calibration,
    comparison,
    metrics,
    thresholds,
)
from roundcast.evaluation.predictions import get_evaluable_predictions
from roundcast.functions.game import is_pistol_round
from roundcast.sources.tables import read_table

_MODEL_KEYS = ["model_name"]


def _read_predictions(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return get_evaluable_predictions(
        read_table(spark, folder, "prediction_log"), *columns
    )


def evaluate_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's confusion matrix counts, exact AUC, F1 and tuning scores."""
    summary = metrics.summarize(_read_predictions(spark, folder), _MODEL_KEYS)
    return summary.select(
        *_MODEL_KEYS, "n_rows", *metrics.CONFUSION_COLUMNS, *metrics.METRICS
    )


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class, with averages."""
    summary = metrics.summarize_without_auc(
        _read_predictions(spark, folder), _MODEL_KEYS
    )
    return metrics.build_classification_report(summary, _MODEL_KEYS)


def metrics_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's classification report and AUC in the wide format used in training."""
    return metrics.build_metrics_table(
        metrics.summarize(_read_predictions(spark, folder), _MODEL_KEYS), _MODEL_KEYS
    )


def metrics_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's accuracy, log loss and AUC by map and round type (pistol or not)."""
    segment_keys = [*_MODEL_KEYS, "map", "is_pistol_round"]
    predictions = _read_predictions(spark, folder, "map", "round")
    summary = metrics.summarize(
        predictions.withColumn(segment_keys[-1], is_pistol_round()), segment_keys
    )
    return summary.select(*segment_keys, "n_rows", "accuracy", "log_loss", "auc")


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves."""
    return thresholds.roc_curve(_read_predictions(spark, folder), _MODEL_KEYS)


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the probability threshold that maximizes each model's balanced accuracy."""
    return thresholds.find_best_threshold(_read_predictions(spark, folder), _MODEL_KEYS)


def calibration_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's binned predicted probabilities with observed T-side win rates."""
    return calibration.calibration_bins(_read_predictions(spark, folder), _MODEL_KEYS)


def isotonic_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a monotonic mapping from each model's scores to observed win rates."""
    return calibration.fit_isotonic_calibration(
        _read_predictions(spark, folder), _MODEL_KEYS
    )


def model_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each pair of models using only the ticks scored by both."""
    return comparison.compare_model_pairs(
        _read_predictions(spark, folder, "demo_file", "tick")
    )


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each model's cumulative AUC by day, accurate to within 0.002."""
    predictions = _read_predictions(spark, folder, "scored_at")
    dated_predictions = predictions.withColumn(
        "scored_on", F.col("scored_at").cast("date")
    )
    return auc_trend.compute_cumulative_auc(dated_predictions, _MODEL_KEYS, "scored_on")


def auc_bootstrap_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's AUC by resampling whole demo files."""
    return bootstrap.bootstrap_auc_interval(
        _read_predictions(spark, folder, "demo_file"), _MODEL_KEYS
    )
