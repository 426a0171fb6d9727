"""Measure feature drift between new matches and the training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundcast.functions import game
from roundcast.learning.encoding import FEATURES
from roundcast.operators.stacking import stack
from roundcast.sources.scratch import checkpoint

# Bin width for each continuous feature, in map units or seconds.
BIN_WIDTHS = {
    "attacker_x": 512,
    "attacker_y": 512,
    "attacker_z": 64,
    "user_x": 512,
    "user_y": 512,
    "user_z": 64,
    "round_time_left": 10,
}


def _bin(name: str) -> Column:
    value = (
        F.floor(F.col(name) / BIN_WIDTHS[name]) if name in BIN_WIDTHS else F.col(name)
    )
    return value.cast("string").alias(name)


def compute_feature_drift(training_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the distribution shift of each model feature between training and new kills.

    ``shift`` is the total variation distance: the fraction of new kills that would have to change
    bins for the distributions to match. ``unseen_share`` is the fraction in bins not seen during
    training. Missing values get their own bin. Both metrics are null if either table is empty.
    """
    combined = stack(
        kills.withColumn("is_pistol_round", game.is_pistol_round()).select(
            F.lit(is_new).alias("is_new"), *map(_bin, FEATURES)
        )
        for kills, is_new in ((training_df, False), (new_df, True))
    )
    bin_counts = checkpoint(
        combined.unpivot("is_new", list(FEATURES), "feature", "bin")
        .groupBy("feature", "bin")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    feature_totals = bin_counts.groupBy("feature").agg(
        F.sum("old").alias("n_training"), F.sum("new").alias("n_new")
    )
    training_share = F.try_divide("old", "n_training")
    new_share = F.try_divide("new", "n_new")
    return (
        bin_counts.join(F.broadcast(feature_totals), "feature")
        .groupBy("feature", "n_training", "n_new")
        .agg(
            (F.sum(F.abs(new_share - training_share)) / 2).alias("shift"),
            F.sum((training_share == 0).cast("int") * new_share).alias("unseen_share"),
        )
    )
