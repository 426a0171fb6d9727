"""Calibration curves and isotonic calibration for predicted probabilities."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundcast.evaluation.metrics import count_labels
from roundcast.functions.scores import squared_error
from roundcast.operators.ordered import BLOCK, with_previous, with_range_blocks
from roundcast.sources.scratch import checkpoint

# Number of adjacent blocks merged by one task at each level of the isotonic fit.
MERGE_FAN_IN = 64


def calibration_bins(
    predictions: DataFrame, keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute mean probability, observed win rate and Brier score per equal-width probability bin."""
    bin_number = F.least(F.floor(n_bins * F.col("probability")), F.lit(n_bins - 1))
    return predictions.groupBy(*keys, bin_number.cast("int").alias("bin")).agg(
        F.count("*").alias("n_rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("t_win_rate"),
        F.avg(squared_error()).alias("brier"),
    )


def _pool_adjacent_violators(
    pools: DataFrame, keys: Sequence[str], blocks_per_task: int
) -> DataFrame:
    """Merge adjacent pools within each range of blocks until win rates are strictly increasing.

    Each pool is represented by its lowest-probability row, with the pool's total label counts.
    """

    def merge_pools(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("probability")
        stack = []
        counts = zip(pdf["positives"].tolist(), pdf["negatives"].tolist(), strict=True)
        for start_index, (wins, losses) in enumerate(counts):
            while stack and stack[-1][1] * losses >= wins * stack[-1][2]:
                start_index, prev_wins, prev_losses = stack.pop()
                wins = wins + prev_wins
                losses = losses + prev_losses
            stack.append((start_index, wins, losses))
        start_indices, positives, negatives = map(list, zip(*stack, strict=True))
        return pdf.iloc[start_indices].assign(positives=positives, negatives=negatives)

    chunked_pools = pools.withColumn("_run", F.floor(F.col(BLOCK) / blocks_per_task))
    return (
        chunked_pools.groupBy(*keys, "_run")
        .applyInPandas(merge_pools, chunked_pools.schema)
        .drop("_run")
    )


def fit_isotonic_calibration(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a non-decreasing least-squares mapping from probability to win rate for each group.

    Pooling adjacent violators is order-independent, so each probability range is pooled
    separately and the few remaining pools are merged in a tree reduction. With binary labels,
    n predictions produce at most about n^(2/3) pools.
    """
    counts = count_labels(predictions, [*keys, "probability"])
    scores = checkpoint(with_range_blocks(counts, *keys, "probability"))
    last_block = scores.agg(F.max(BLOCK)).first()[0] or 0
    blocks_per_task = 1
    pools = _pool_adjacent_violators(scores, keys, blocks_per_task)
    while blocks_per_task <= last_block:
        blocks_per_task *= MERGE_FAN_IN
        pools = _pool_adjacent_violators(pools, keys, blocks_per_task)

    n_rows = F.col("positives") + F.col("negatives")
    steps = checkpoint(pools).withColumns(
        {"rate": F.col("positives") / n_rows, "is_score": F.lit(False)}
    )
    steps_and_scores = steps.unionByName(
        scores.withColumn("is_score", F.lit(True)), allowMissingColumns=True
    )
    fitted = with_previous(
        steps_and_scores, keys, ["probability", "is_score"], "rate", F.col(BLOCK)
    )
    return fitted.where("is_score").select(
        *keys,
        "probability",
        n_rows.alias("n_rows"),
        F.col("positives").alias("n_t_won"),
        F.col("previous").alias("calibrated"),
    )
