"""Reproduce MLlib's candidate split thresholds so shared-pass training fits the same trees."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundcast.sources.shipping import ship_package

_MIN_SAMPLE_ROWS = 10_000


def _draw_mllib_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib for this seed. `DataFrame.sample` would pick different rows."""
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _find_quantile_midpoints(
    sample: np.ndarray, n_expected: float, max_bin: int
) -> list[float]:
    """Return midpoints of adjacent values that split a sample into roughly equal-frequency bins.

    The zero count is inferred as the expected sample size minus the nonzero count.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := n_expected - counts.sum()) > 1e-6:
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(1.0 * counts, zero_idx, n_zeros)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(midpoints) < max_bin:
        return midpoints
    target = stride = n_expected / max_bin
    cum_counts = counts.cumsum().tolist()
    thresholds = []
    for midpoint, before, after in zip(
        midpoints, cum_counts, cum_counts[1:], strict=False
    ):
        if abs(before - target) < abs(after - target):
            thresholds.append(midpoint)
            target += stride
    return thresholds


def find_candidate_thresholds(
    df: DataFrame, n_rows: int, max_bin: int, seed: int
) -> list[np.ndarray]:
    """Return sorted thresholds per feature, sampling about ``max_bin ** 2`` materialized rows."""
    max_bin = min(max_bin, n_rows)
    fraction = min(1.0, max(max_bin**2, _MIN_SAMPLE_ROWS) / n_rows)

    def find_thresholds(sample: pa.Table) -> pa.Table:
        midpoints = _find_quantile_midpoints(
            sample["value"].to_numpy(), fraction * n_rows, max_bin
        )
        thresholds = pa.array([midpoints], pa.list_(pa.float64()))
        return pa.table({"feature": sample["feature"][:1], "thresholds": thresholds})

    ship_package(df.sparkSession)
    sample = _draw_mllib_sample(df, fraction, seed) if fraction < 1 else df
    grouped = sample.select(F.posexplode("features").alias("feature", "value")).groupBy(
        "feature"
    )
    rows = grouped.applyInArrow(
        find_thresholds, "feature int, thresholds array<double>"
    ).collect()
    return [np.array(thresholds) for _, thresholds in sorted(rows)]
