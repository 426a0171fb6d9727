"""Exact quantiles for groups of any size, without a full sort."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundcast.operators.lookup import join_lookup, measure_table_bytes
from roundcast.operators.ordered import with_running_sums
from roundcast.sources.scratch import checkpoint

# Buckets are about 3% wide, so all finite doubles fall into fewer than 50,000 of them.
_BUCKETS_PER_LOG = 32


def _count_near_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Iterable[float]
) -> DataFrame:
    """Count rows per distinct value in buckets containing a quantile, and per bucket elsewhere."""
    bucket = F.floor(
        _BUCKETS_PER_LOG * F.signum(value_col) * F.log1p(F.abs(value_col))
    ).alias("bucket")
    bucketed = df.filter(F.col(value_col).isNotNull()).select(*keys, value_col, bucket)
    group_window = Window.partitionBy(*keys)
    end_rank = F.sum("count").over(group_window.orderBy("bucket"))
    is_candidate = F.lit(False)
    for fraction in fractions:
        rank = (F.sum("count").over(group_window) - 1) * fraction
        is_candidate |= (end_rank - F.col("count") <= F.ceil(rank)) & (
            F.floor(rank) < end_rank
        )
    histogram = checkpoint(
        bucketed.groupBy(*keys, "bucket")
        .agg(F.min(value_col).alias(value_col), F.count("*").alias("count"))
        .withColumn("is_near", is_candidate)
    )
    candidates = histogram.filter("is_near").select(*keys, "bucket", "is_near")
    return (
        join_lookup(
            bucketed, candidates, [*keys, "bucket"], measure_table_bytes(candidates)
        )
        .filter("is_near")
        .groupBy(*keys, value_col)
        .count()
        .union(histogram.filter(~F.col("is_near")).select(*keys, value_col, "count"))
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **fractions: float
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, with one column per named fraction.

    A histogram locates the buckets containing the target ranks, and only their values are ranked.
    Groups with only null values are omitted. ``df`` is scanned twice.
    """
    counts = _count_near_quantiles(df, keys, value_col, fractions.values())
    start_rank = F.col("count_before")

    def value_at(rank: Column) -> Column:
        return F.max(
            F.when(
                (start_rank <= rank) & (rank < start_rank + F.col("count")),
                F.col(value_col),
            )
        )

    def interpolate_quantile(fraction: float) -> Column:
        rank = (F.col("count_total") - 1) * fraction
        lower = value_at(F.floor(rank))
        upper = value_at(F.ceil(rank))
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    return (
        with_running_sums(counts, keys, [value_col], ["count"])
        .groupBy(*keys)
        .agg(
            *(
                interpolate_quantile(fraction).alias(name)
                for name, fraction in fractions.items()
            )
        )
    )
