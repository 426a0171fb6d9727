"""Pairwise model comparison on the ticks scored by both models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundcast.functions.scores import is_correct, squared_error


def compare_model_pairs(predictions: DataFrame) -> DataFrame:
    """Compute correctness counts and Brier scores for each model pair on moments both scored.

    A moment is keyed by ``demo_file`` and ``tick``; only each model's latest prediction is used.
    Moments are first aggregated by outcome pattern (which models scored them, and which were
    correct), so only the few distinct patterns are exploded into pairs.
    """
    moment_keys = ["demo_file", "tick"]
    latest_predictions = predictions.groupBy(*moment_keys, "model_name").agg(
        F.max_by(is_correct(), "prediction_id").alias("is_right"),
        F.max_by(squared_error(), "prediction_id").alias("error"),
    )
    model_result = F.struct(F.struct("model_name", "is_right").alias("own"), "error")
    # The collected list is bounded: each moment has at most one result per model.
    moments = latest_predictions.groupBy(*moment_keys).agg(
        F.sort_array(F.collect_list(model_result)).alias("calls")
    )
    outcome_patterns = (
        moments.filter(F.size("calls") > 1)
        .select(F.col("calls.own").alias("line_up"), F.inline("calls"))
        .groupBy("line_up", "own")
        .agg(F.count("*").alias("moments"), F.sum("error").alias("error"))
    )

    model = F.col("own.model_name")
    other_model = F.col("other.model_name")
    model_correct = F.col("own.is_right")
    other_correct = F.col("other.is_right")

    def count_moments(condition: Column) -> Column:
        return F.sum(
            F.when((model < other_model) & condition, F.col("moments")).otherwise(0)
        )

    n_moments = count_moments(F.lit(True))
    return (
        outcome_patterns.withColumn("other", F.explode("line_up"))
        .filter(model != other_model)
        .groupBy(
            F.least(model, other_model).alias("model_a"),
            F.greatest(model, other_model).alias("model_b"),
        )
        .agg(
            n_moments.alias("n_moments"),
            count_moments(model_correct & other_correct).alias("both_right"),
            count_moments(model_correct & ~other_correct).alias("only_a_right"),
            count_moments(~model_correct & other_correct).alias("only_b_right"),
            count_moments(~model_correct & ~other_correct).alias("both_wrong"),
            (F.sum(F.when(model < other_model, F.col("error"))) / n_moments).alias(
                "brier_a"
            ),
            (F.sum(F.when(model > other_model, F.col("error"))) / n_moments).alias(
                "brier_b"
            ),
        )
    )
