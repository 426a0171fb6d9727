"""Streaming jobs that score kills and monitor logged predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundcast.functions import scores
from roundcast.learning.model import WinModel
from roundcast.streaming.sink import LiveTable, upsert


def follow_model_health(
    log: DataFrame, path: str, interval: str | None = None
) -> LiveTable:
    """Maintain daily volume, failures, accuracy and log loss per model, including late rows."""
    is_evaluable = scores.is_evaluable()
    daily_metrics_df = (
        log.select("prediction_id", "model_name", "probability", "label", "scored_at")
        .dropDuplicates(["prediction_id"])
        .groupBy("model_name", F.col("scored_at").cast("date").alias("scored_on"))
        .agg(
            F.count("*").alias("n_logged"),
            F.count_if(~scores.is_scored()).alias("n_failed"),
            F.count_if(is_evaluable).alias("n_evaluated"),
            F.avg(F.when(is_evaluable, scores.is_correct().cast("int"))).alias(
                "accuracy"
            ),
            F.avg(
                F.when(
                    is_evaluable,
                    scores.negative_log_likelihood(scores.winner_probability()),
                )
            ).alias("log_loss"),
        )
    )
    return upsert(daily_metrics_df, path, ["model_name", "scored_on"], interval)


def follow_win_probability(
    kills: DataFrame, model: WinModel, path: str, interval: str | None = None
) -> LiveTable:
    """Score kills and maintain the latest, minimum and maximum win probability for each round."""
    latest_kill = F.max(F.struct("tick", "row_id", "probability"))
    rounds_df = (
        model.score(kills)
        .groupBy("demo_file", "round")
        .agg(
            F.count("*").alias("kills"),
            latest_kill["row_id"].alias("last_row_id"),
            latest_kill["probability"].alias("probability"),
            F.min("probability").alias("min_probability"),
            F.max("probability").alias("max_probability"),
        )
    )
    return upsert(rounds_df, path, ["demo_file", "round"], interval)
