"""Per-group minimum covariance determinant (MCD) estimation using DataFrame expressions.

The MCD estimate is the mean and covariance of the fixed-size subset of a group whose covariance has
the smallest determinant. Concentration steps (C-steps) find it by repeatedly refitting on the rows
closest to the current estimate (Rousseeuw and Van Driessen, 1999). As in the deterministic and
regularised variants (Hubert et al., 2012; Boudt et al., 2020), the steps run from a few fixed
initial estimates, and a floor is added to each variance so that the covariance stays invertible
when a feature is constant in most rows.

Input points have the columns ``group``, ``x0``, ``x1``, ... An estimate has the columns ``mean<i>``
and the Cholesky factor ``factor<i>_<j>`` of its covariance.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundcast.operators.lookup import HotKeys, join_lookup, measure_table_bytes
from roundcast.sources.scratch import checkpoint

SUPPORT_FRACTION = 0.75

# Stop iterating once no group's determinant decreases by more than about 1%.
_TOLERANCE = 0.01
# Rank rows by distance buckets about 3% wide to avoid sorting the rows of a group.
_BUCKETS_PER_LOG = 32
_REWEIGHTING_LEVEL = 0.975
_IQR_IN_SIGMAS = 1.349


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, half = dof / 2, value / 2
    powers = (shape + term for term in range(100 + math.ceil(value)))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Compute the chi-squared quantile (inverse CDF) by bisection."""
    low, high = 0.0, 200.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_squared_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _lower_triangle_indices(n_features: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n_features) for j in range(i + 1)]


def with_squared_distance(df: DataFrame, n_features: int) -> DataFrame:
    """Add the squared Mahalanobis ``distance`` to points already joined with an estimate."""
    for i in range(n_features):
        solved_terms = "".join(f" - factor{i}_{j} * z{j}" for j in range(i))
        df = df.withColumn(
            f"z{i}", F.expr(f"(x{i} - mean{i}{solved_terms}) / factor{i}_{i}")
        )
    sum_of_squares = " + ".join(f"z{i} * z{i}" for i in range(n_features))
    return df.withColumn("distance", F.expr(sum_of_squares))


def _moment_aggregates(n_features: int) -> dict[str, Column]:
    return {
        "n": F.count("*"),
        **{f"sum{i}": F.sum(f"x{i}") for i in range(n_features)},
        **{
            f"sum{i}_{j}": F.expr(f"sum(x{i} * x{j})")
            for i, j in _lower_triangle_indices(n_features)
        },
    }


def _sum_moments(df: DataFrame, n_features: int, *keys: str | Column) -> DataFrame:
    moments = (
        moment.alias(name) for name, moment in _moment_aggregates(n_features).items()
    )
    return df.groupBy("group", *keys).agg(*moments)


def _estimate_from_moments(
    moments: DataFrame, std_floors: Sequence[float], kept_share: float
) -> DataFrame:
    """Build estimates from the moments of the central ``kept_share``, corrected for trimming."""
    n_features, consistency_factor = len(std_floors), 1.0
    if kept_share < 1:
        cutoff = chi_squared_quantile(kept_share, n_features)
        consistency_factor = kept_share / chi_squared_cdf(cutoff, n_features + 2)
    df = moments.withColumns(
        {f"mean{i}": F.expr(f"sum{i} / n") for i in range(n_features)}
    )

    def build_residual_sql(i: int, j: int) -> str:
        solved_terms = "".join(f" - factor{i}_{k} * factor{j}_{k}" for k in range(j))
        return f"({consistency_factor}D * (sum{i}_{j} / n - mean{i} * mean{j}){solved_terms})"

    for j, std_floor in enumerate(std_floors):
        diagonal = f"sqrt({build_residual_sql(j, j)} + {std_floor**2}D)"
        exprs = {
            i: f"{build_residual_sql(i, j)} / {diagonal}"
            for i in range(j + 1, n_features)
        }
        exprs[j] = diagonal
        df = df.withColumns({f"factor{i}_{j}": F.expr(sql) for i, sql in exprs.items()})
    log_diagonal = " + ".join(f"ln(factor{i}_{i})" for i in range(n_features))
    df = df.withColumn("log_determinant", F.expr(f"2 * ({log_diagonal})"))
    return df.drop(*_moment_aggregates(n_features))


def _compute_initial_estimates(
    points: DataFrame, std_floors: Sequence[float]
) -> DataFrame:
    """Return two initial estimates per group: one classical and one from medians and IQRs."""
    features = range(len(std_floors))
    classical = _estimate_from_moments(
        _sum_moments(points, len(std_floors)), std_floors, kept_share=1
    )
    quartiles = points.groupBy("group").agg(
        *(
            F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}")
            for i in features
        )
    )

    def build_cholesky_entry(i: int, j: int) -> Column:
        robust_std = (F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / _IQR_IN_SIGMAS
        return F.hypot(robust_std, F.lit(std_floors[i])) if i == j else F.lit(0.0)

    medians = quartiles.select(
        "group",
        F.lit("medians").alias("start"),
        *(F.col(f"q{i}")[1].alias(f"mean{i}") for i in features),
        *(
            build_cholesky_entry(i, j).alias(f"factor{i}_{j}")
            for i, j in _lower_triangle_indices(len(std_floors))
        ),
    )
    classical = classical.drop("log_determinant").withColumn(
        "start", F.lit("classical")
    )
    return medians.unionByName(classical).withColumn("log_determinant", F.lit(math.inf))


def _run_concentration_step(
    distances: DataFrame, std_floors: Sequence[float], support: float
) -> DataFrame:
    """Run one C-step, weighting the boundary bucket so the total weight matches the support."""
    keys = ["start", F.col("log_determinant").alias("previous")]
    distance_bucket = F.floor(_BUCKETS_PER_LOG * F.log1p("distance")).alias("ring")
    window = Window.partitionBy("group", "start")
    n_preceding = F.sum("n").over(window.orderBy("ring")) - F.col("n")
    weight = F.least(
        F.lit(1.0), (support * F.sum("n").over(window) - n_preceding) / F.col("n")
    )
    moments = (
        _sum_moments(distances, len(std_floors), *keys, distance_bucket)
        .withColumn("weight", weight)
        .filter("weight > 0")
        .groupBy("group", "start", "previous")
        .agg(
            *(
                F.expr(f"sum(weight * {name}) AS {name}")
                for name in _moment_aggregates(len(std_floors))
            )
        )
    )
    return _estimate_from_moments(moments, std_floors, support)


def robust_estimates(
    points: DataFrame, std_floors: Sequence[float], support: float = SUPPORT_FRACTION
) -> DataFrame:
    """Return one reweighted MCD estimate per group.

    ``std_floors`` holds each feature's minimum standard deviation, and ``support`` is the fraction
    of a group assumed to be free of outliers. ``points`` should be materialised, because every step
    aggregates all of its rows.
    """
    if not 0.5 <= support <= 1 or min(std_floors) <= 0:
        raise ValueError("the support must be from 0.5 to 1, and all floors positive")
    n_features = len(std_floors)
    estimates = checkpoint(_compute_initial_estimates(points, std_floors))
    n_bytes = measure_table_bytes(estimates)
    hot_groups = HotKeys(points, ["group"])

    def compute_distances(group_estimates: DataFrame) -> DataFrame:
        joined = join_lookup(points, group_estimates, ["group"], n_bytes, hot_groups)
        return with_squared_distance(joined, n_features)

    # The floors give every determinant a lower bound, so the loop always terminates.
    is_improving = True
    while is_improving:
        estimates = checkpoint(
            _run_concentration_step(compute_distances(estimates), std_floors, support)
        )
        improvement = estimates.agg(
            F.max(F.col("previous") - F.col("log_determinant"))
        ).first()[0]
        estimates = estimates.drop("previous")
        is_improving = (improvement or 0) > _TOLERANCE

    rank = F.row_number().over(
        Window.partitionBy("group").orderBy("log_determinant", "start")
    )
    best_estimates = estimates.withColumn("rank", rank).filter("rank = 1")
    cutoff = chi_squared_quantile(_REWEIGHTING_LEVEL, n_features)
    inliers = compute_distances(best_estimates).filter(F.col("distance") <= cutoff)
    return _estimate_from_moments(
        _sum_moments(inliers, n_features), std_floors, _REWEIGHTING_LEVEL
    )
