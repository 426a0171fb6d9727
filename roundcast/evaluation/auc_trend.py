"""Cumulative daily AUC without re-sorting the full history for each day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundcast.evaluation.metrics import (
    LABEL_COUNT_COLUMNS,
    area_under_curve,
    count_labels,
    summarize,
)
from roundcast.operators.binning import with_bins
from roundcast.operators.lookup import join_lookup, measure_table_bytes
from roundcast.sources.scratch import checkpoint

BIN_BITS = 10


def _with_calendar(
    rows: DataFrame, days: DataFrame, keys: Sequence[str], day_col: str
) -> DataFrame:
    """Add a ``days`` array column with the distinct days for each row's group."""
    calendars = checkpoint(
        days.groupBy(*keys).agg(F.collect_set(day_col).alias("days"))
    )
    return join_lookup(rows, calendars, keys, measure_table_bytes(calendars))


def _build_cumulative_histograms(
    binned: DataFrame, keys: Sequence[str], day_col: str
) -> DataFrame:
    """Compute cumulative label counts per active day and bin, flagging bins whose scores all tie."""
    daily_counts = checkpoint(
        binned.groupBy(*keys, day_col, "bin").agg(
            *(F.sum(name).alias(name) for name in LABEL_COUNT_COLUMNS),
            F.min("probability").alias("lowest"),
            F.max("probability").alias("highest"),
        )
    )
    day_window = Window.partitionBy(*keys, "bin").orderBy(day_col)
    bins = daily_counts.select(
        *keys,
        "bin",
        F.col(day_col).alias("since"),
        F.lead(day_col).over(day_window).alias("until"),
        *(F.sum(name).over(day_window).alias(name) for name in LABEL_COUNT_COLUMNS),
        (F.min("lowest").over(day_window) == F.max("highest").over(day_window)).alias(
            "is_tie"
        ),
    )
    # Forward-fill each bin's counts across active days until its next update.
    effective_days = F.expr(
        "filter(days, day -> day >= since AND (day < until OR until IS NULL))"
    )
    return _with_calendar(bins, daily_counts, keys, day_col).withColumn(
        day_col, F.explode(effective_days)
    )


def compute_cumulative_auc(
    predictions: DataFrame, keys: Sequence[str], day_col: str, max_error: float = 0.002
) -> DataFrame:
    """Compute cumulative ``n_rows`` and ``auc`` for each group and active day.

    AUC is estimated from daily histograms. Only pairs in the same bin introduce error, at most
    0.5 per pair, so every estimate has a known error bound. Days whose bound exceeds ``max_error``,
    typically early days with few predictions, fall back to exact computation.
    """
    counts = checkpoint(count_labels(predictions, [*keys, day_col, "probability"]))
    histograms = _build_cumulative_histograms(
        with_bins(counts, keys, "probability", BIN_BITS), keys, day_col
    )

    positives = F.col("positives").cast("double")
    negatives = F.col("negatives")
    bin_window = Window.partitionBy(*keys, day_col).orderBy("bin")
    ambiguous_pairs = F.sum(
        F.when(F.col("is_tie"), 0.0).otherwise(positives * negatives)
    )
    is_within_tolerance = ambiguous_pairs / 2 <= max_error * F.sum(positives) * F.sum(
        negatives
    )
    estimates = checkpoint(
        histograms.withColumn("below", F.sum(negatives).over(bin_window) - negatives)
        .groupBy(*keys, day_col)
        .agg(
            (F.sum("positives") + F.sum("negatives")).alias("n_rows"),
            area_under_curve(F.col("below")).alias("auc"),
            is_within_tolerance.alias("is_close_enough"),
        )
    )

    columns = [*keys, day_col, "n_rows", "auc"]
    accepted = estimates.filter("is_close_enough").select(*columns)
    fallback_days = estimates.filter(~F.col("is_close_enough")).select(*keys, day_col)
    if fallback_days.isEmpty():
        return accepted
    effective_days = F.filter("days", lambda day: day >= F.col(day_col))
    histories = _with_calendar(predictions, fallback_days, keys, day_col).withColumn(
        day_col, F.explode(effective_days)
    )
    return accepted.unionByName(summarize(histories, [*keys, day_col]).select(*columns))
