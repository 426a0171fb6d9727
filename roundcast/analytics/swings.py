"""Player and round metrics derived from a model's logged win probabilities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundcast.functions.game import SIDES
from roundcast.functions.scores import winner_probability
from roundcast.operators.ordered import tick_block, with_previous

INITIAL_WIN_PROBABILITY = 0.5


def win_probability_added(predictions: DataFrame) -> DataFrame:
    """Compute how much each attacker's kills changed their side's win probability, per model.

    A kill's swing is the change from the round's previous prediction, or from 0.5 if there is none.
    """
    lagged = with_previous(
        predictions,
        keys=["model_name", "demo_file", "round"],
        order=["tick", "prediction_id"],
        column="probability",
        block=tick_block(),
    )
    change = F.col("probability") - F.coalesce(
        "previous", F.lit(INITIAL_WIN_PROBABILITY)
    )
    swing = F.when(F.col("attacker_team_name") == "T", change).otherwise(0.0 - change)
    has_attacker = F.col("attacker_name").isNotNull() & F.col(
        "attacker_team_name"
    ).isin(*SIDES)
    return (
        lagged.filter(has_attacker)
        .groupBy("model_name", "attacker_name")
        .agg(
            F.count("*").alias("kills"),
            F.sum(F.when(swing > 0, swing).otherwise(0.0)).alias("gained"),
            F.sum(F.when(swing < 0, -swing).otherwise(0.0)).alias("lost"),
            F.max(swing).alias("best_swing"),
        )
    )


def biggest_comebacks(predictions: DataFrame, top_n: int = 10) -> DataFrame:
    """Find the rounds won from the lowest win probability, and that low point, per model and map.

    Spark applies the rank limit before the shuffle, so each task emits at most ``top_n`` rounds
    per map, regardless of skew.
    """
    low_point = F.min(
        F.struct(
            winner_probability().alias("winner_chance"),
            "tick",
            "prediction_id",
            "label",
        )
    )
    round_keys = ["model_name", "map", "demo_file", "round"]
    rounds = (
        predictions.groupBy(*round_keys)
        .agg(low_point.alias("low"))
        .select(*round_keys, "low.*")
    )
    rank_window = Window.partitionBy("model_name", "map").orderBy(
        "winner_chance", "demo_file", "round"
    )
    return rounds.select(
        "model_name",
        "map",
        F.row_number().over(rank_window).alias("comeback_rank"),
        "demo_file",
        "round",
        "tick",
        "label",
        "winner_chance",
    ).filter(F.col("comeback_rank") <= top_n)
