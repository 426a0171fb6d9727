"""Previews and summary statistics for large feature tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundcast.learning.encoding import FEATURES, LABEL
from roundcast.operators.binning import bin_edges
from roundcast.sources.schemas import KILL_FEATURES

NUMERIC = tuple(
    name for name in FEATURES if KILL_FEATURES.get(name) in ("int", "bigint", "double")
)
CONTINUOUS = tuple(name for name in NUMERIC if KILL_FEATURES[name] == "double")


def preview(kills: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first rows by ``row_id``, using a per-partition top-N instead of a full sort."""
    return kills.orderBy("row_id").limit(n_rows)


def profile_features(kills: DataFrame) -> DataFrame:
    """Compute summary statistics and null counts for each numeric feature by label, in one scan."""

    def build_stats_struct(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("feature"),
            F.col(LABEL),
            F.count("*").alias("n_rows"),
            F.count_if(value.isNull()).alias("n_missing"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("std_value"),
        )

    profiles = kills.groupBy(LABEL).agg(
        F.array(*map(build_stats_struct, NUMERIC)).alias("profiles")
    )
    return profiles.select(F.inline("profiles"))


def compute_feature_bin_edges(kills: DataFrame, n_bins: int = 255) -> DataFrame:
    """Compute approximate equal-frequency bin edges per continuous feature, numbered from 1."""
    edges_df = kills.agg(*(bin_edges(name, n_bins).alias(name) for name in CONTINUOUS))
    return (
        edges_df.unpivot([], list(CONTINUOUS), "feature", "edges")
        .select("feature", F.posexplode("edges").alias("edge", "value"))
        .withColumn("edge", F.col("edge") + 1)
    )
