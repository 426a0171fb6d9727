"""Retrain on new matches and promote the model only if its validation loss improves."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundcast.extraction.incremental import FeatureStore
from roundcast.extraction.kills import union_batches
from roundcast.learning.model import WinModel
from roundcast.learning.training import evaluate_model
from roundcast.operators.ordered import with_position
from roundcast.operators.sampling import VALIDATION_FRACTION, with_row_ids
from roundcast.operators.stacking import stack
from roundcast.sources.scratch import checkpoint, stage


def _split_by_arrival(
    store: FeatureStore, holdout_fraction: float
) -> tuple[DataFrame, DataFrame]:
    """Split kills into training and validation sets, holding out the matches that arrived last."""
    kills = stage(store.read(), "new-kills")
    matches = (
        store.uploads()
        .join(kills, "match_id", "left_semi")
        .select("match_id", "arrived_at")
    )
    ranked = checkpoint(
        with_position(matches, [], ["arrived_at", "match_id"], "position")
    )
    n_train_matches = math.floor(ranked.count() * (1 - Fraction(str(holdout_fraction))))
    latest = ranked.filter(F.col("position") >= n_train_matches)
    training, validation = (
        kills.join(latest, "match_id", how) for how in ("left_anti", "left_semi")
    )
    return training.drop("match_id"), validation.drop("match_id")


def retrain_and_promote(
    model_path: str,
    old_kills: DataFrame,
    store: FeatureStore,
    holdout_fraction: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Retrain the current model with the store's new matches and promote it if it improves.

    ``old_kills`` is the current model's training data. The latest matches are held out, and the
    retrained model is saved only if its log loss on them is strictly lower. Returns metrics for
    the 'current' and 'retrained' ``model``, with ``in_use`` marking the one that is now active.
    """
    current = WinModel.load(old_kills.sparkSession, model_path)
    current.require_options(store.options)
    new_kills, validation = _split_by_arrival(store, holdout_fraction)
    training = with_row_ids(union_batches({"old": old_kills, "new": new_kills}))
    retrained = current.refit(training)

    def evaluate(name: str, model: WinModel, train_df: DataFrame) -> DataFrame:
        n_train = F.lit(train_df.count()).cast("bigint").alias("n_train")
        return evaluate_model(model, validation).select(
            F.lit(name).alias("model"), n_train, "*"
        )

    metrics = stack(
        [
            evaluate("current", current, old_kills),
            evaluate("retrained", retrained, training),
        ]
    )
    results = checkpoint(metrics)
    loss = dict(results.select("model", "log_loss").collect())
    is_better = loss["retrained"] is not None and loss["retrained"] < loss["current"]
    if is_better:
        retrained.save(model_path)
    return results.withColumn(
        "in_use", F.col("model") == ("retrained" if is_better else "current")
    )
