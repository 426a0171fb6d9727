"""Cluster bootstrap confidence intervals for AUC, since kills within a recording are correlated."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundcast.evaluation.metrics import (
    LABEL_COUNT_COLUMNS,
    area_under_curve,
    count_labels,
    summarize,
)
from roundcast.operators.binning import with_bins
from roundcast.operators.lookup import join_null_safe
from roundcast.operators.ordered import with_running_sums
from roundcast.operators.sampling import SEED
from roundcast.sources.scratch import checkpoint

# The bin count is increased until the AUC error from binning is within this tolerance.
MAX_BINNING_ERROR = 0.0005
_BIN_BITS = range(8, 14)
FILES_PER_CHUNK = 4096
# Bootstrap percentiles are not meaningful with fewer recordings than this.
MIN_FILES = 10


def _compute_binning_error(binned: DataFrame, keys: Sequence[str]) -> float:
    """Return the worst-case AUC error across groups from treating scores in a bin as ties."""
    has_distinct_scores = F.min("probability") < F.max("probability")
    positives = F.sum("label").cast("double")
    negatives = F.sum(1 - F.col("label"))
    bins = binned.groupBy(*keys, "bin").agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.when(has_distinct_scores, positives * negatives).alias("unsure"),
    )
    ambiguous_ratio = F.try_divide(
        F.sum("unsure"), F.sum("positives") * F.sum("negatives")
    )
    return (
        bins.groupBy(*keys)
        .agg(ambiguous_ratio.alias("share"))
        .agg(F.max("share"))
        .first()[0]
        or 0
    ) / 2


def _assign_score_bins(
    predictions: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return predictions with a ``bin`` column satisfying `MAX_BINNING_ERROR`, and the bin count."""
    for bits in _BIN_BITS:
        binned = with_bins(predictions, keys, "probability", bits, "label")
        if _compute_binning_error(binned, keys) <= MAX_BINNING_ERROR:
            return binned, 2**bits
    raise RuntimeError(f"{2 ** _BIN_BITS[-1]} bins are too few for these scores")


def _build_file_histograms(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count labels per recording and score bin, and assign recordings to chunks of bounded size."""
    files = (
        predictions.select(*keys, "demo_file").distinct().withColumn("files", F.lit(1))
    )
    chunks = with_running_sums(files, keys, ["demo_file"], ["files"]).select(
        *keys,
        "demo_file",
        F.col("files_total").alias("n_files"),
        F.floor(F.col("files_before") / FILES_PER_CHUNK).alias("chunk"),
        (F.col("files_before") % FILES_PER_CHUNK).alias("slot"),
    )
    counts = count_labels(predictions, [*keys, "demo_file", "bin"])
    eligible_files = chunks.where(F.col("n_files") >= MIN_FILES)
    return join_null_safe(counts, eligible_files, [*keys, "demo_file"]).drop(
        "demo_file"
    )


def _resample_histograms(
    histograms: DataFrame, keys: Sequence[str], n_bins: int, n_resamples: int, seed: int
) -> DataFrame:
    """Count labels per resample and bin, weighting each recording's histogram by its draw count."""
    chunk_size = FILES_PER_CHUNK

    def sample_chunk_draws(chunk: int, n_files: int) -> np.ndarray:
        """Sample this chunk's draw counts by bisecting the chunk range with binomial splits.

        Each split is seeded by its range, so all tasks compute it identically without
        coordination, and every resample has exactly ``n_files`` draws.
        """
        draws = np.full(n_resamples, n_files)
        low = 0
        high = -(-n_files // chunk_size)
        while high - low > 1:
            middle = (low + high) // 2
            files_in_range = min(high * chunk_size, n_files) - low * chunk_size
            left_fraction = (middle - low) * chunk_size / files_in_range
            left_draws = np.random.default_rng([seed, low, high]).binomial(
                draws, left_fraction
            )
            if chunk < middle:
                draws, high = left_draws, middle
            else:
                draws, low = draws - left_draws, middle
        return draws

    def resample_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
        chunk = int(pdf["chunk"].iat[0])
        n_files = int(pdf["n_files"].iat[0])
        size = min(chunk_size, n_files - chunk * chunk_size)
        rng = np.random.default_rng([seed, chunk, chunk + 1])
        weights = rng.multinomial(
            sample_chunk_draws(chunk, n_files), np.full(size, 1 / size)
        )
        result = {key: pdf[key].iat[0] for key in keys} | {
            "resample": np.arange(n_resamples)
        }
        for name in LABEL_COUNT_COLUMNS:
            counts_by_file = np.zeros((size, n_bins))
            counts_by_file[pdf["slot"], pdf["bin"]] = pdf[name]
            result[name] = list(weights @ counts_by_file)
        return pd.DataFrame(result)

    fields = [f"`{name}` {dtype}" for name, dtype in histograms.dtypes if name in keys]
    fields += [
        "resample int",
        *(f"{name} array<double>" for name in LABEL_COUNT_COLUMNS),
    ]
    return (
        histograms.groupBy(*keys, "chunk")
        .applyInPandas(resample_chunk, ", ".join(fields))
        .select(
            *keys,
            "resample",
            F.posexplode(F.arrays_zip(*LABEL_COUNT_COLUMNS)).alias("bin", "cell"),
        )
        .groupBy(*keys, "resample", "bin")
        .agg(*(F.sum(f"cell.{name}").alias(name) for name in LABEL_COUNT_COLUMNS))
    )


def bootstrap_auc_interval(
    predictions: DataFrame,
    keys: Sequence[str],
    confidence: float = 0.95,
    n_resamples: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Compute the exact ``auc`` and its percentile bootstrap interval per group with both labels.

    Recordings are resampled with replacement at the original sample size. Rows are never copied
    per resample: each recording is reduced to a histogram once, and all resamples of a chunk of
    recordings are computed as one matrix product.
    """
    predictions = checkpoint(
        predictions.select(*keys, "demo_file", "probability", "label")
    )
    binned, n_bins = _assign_score_bins(predictions, keys)
    histograms = _build_file_histograms(binned, keys)
    resampled = _resample_histograms(histograms, keys, n_bins, n_resamples, seed)
    bin_window = Window.partitionBy(*keys, "resample").orderBy("bin")
    tail_probability = (1 - confidence) / 2
    intervals = (
        resampled.withColumn(
            "below", F.sum("negatives").over(bin_window) - F.col("negatives")
        )
        .groupBy(*keys, "resample")
        .agg(area_under_curve(F.col("below")).alias("auc"))
        .groupBy(*keys)
        .agg(
            F.percentile("auc", tail_probability).alias("auc_low"),
            F.percentile("auc", 1 - tail_probability).alias("auc_high"),
        )
    )
    file_counts = predictions.groupBy(*keys).agg(
        F.count_distinct("demo_file").alias("n_files")
    )
    exact_auc = (
        summarize(predictions, keys)
        .where(F.col("auc").isNotNull())
        .select(*keys, "auc")
    )
    return join_null_safe(
        join_null_safe(file_counts, exact_auc, keys), intervals, keys, "left"
    )
