"""An interpretable per-map win model: ridge logistic regression on the game state."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundcast.analytics.game_states import STATE, with_side_counts
from roundcast.learning.encoding import LABEL
from roundcast.operators.lookup import join_lookup, join_null_safe, measure_table_bytes
from roundcast.sources.scratch import checkpoint

TERMS = ("intercept", *STATE, "minutes_left")
MAX_ITERATIONS = 100


def _count_by_state(kills: DataFrame) -> DataFrame:
    """Count rows and wins by map and term values. The result is small, so iterations are cheap."""
    minutes_left = (F.col("round_time_left") / 60).alias("minutes_left")
    return (
        with_side_counts(kills.where(F.col("round_time_left").isNotNull()))
        .groupBy("map", *STATE, minutes_left)
        .agg(F.count("*").alias("n_rows"), F.sum(LABEL).alias("t_wins"))
        .withColumn("intercept", F.lit(1.0))
    )


def _compute_derivatives(
    counts: DataFrame, models: DataFrame, model_bytes: int
) -> DataFrame:
    """Compute each map's penalized loss, gradient and Hessian at the current ``weights``."""
    log_odds = " + ".join(f"weights[{i}] * {term}" for i, term in enumerate(TERMS))
    gradient = (f"sum((n_rows * chance - t_wins) * {term})" for term in TERMS)
    hessian = (
        f"sum(n_rows * chance * (1 - chance) * {a} * {b})" for a in TERMS for b in TERMS
    )
    softplus = "greatest(log_odds, 0) + log1p(exp(-abs(log_odds)))"
    sums = (
        join_lookup(counts, models.select("map", "weights"), ["map"], model_bytes)
        .withColumn("log_odds", F.expr(log_odds))
        .withColumn("chance", 1 / (1 + F.exp(-F.col("log_odds"))))
        .groupBy("map")
        .agg(
            F.expr(f"sum(n_rows * ({softplus}) - t_wins * log_odds)").alias("loss"),
            F.array(*map(F.expr, gradient)).alias("gradient"),
            F.array(*map(F.expr, hessian)).alias("hessian"),
        )
    )
    penalty = F.aggregate(
        "weights", F.lit(0.0), lambda acc, weight: acc + weight * weight / 2
    )
    return join_null_safe(models, sums, ["map"]).withColumns(
        {
            "loss": F.col("loss") + penalty,
            "gradient": F.zip_with(
                "gradient", "weights", lambda grad, weight: grad + weight
            ),
        }
    )


def _newton_step() -> Column:
    """Return a column that solves for the Newton update to each map's weights."""
    n_terms = len(TERMS)

    @F.pandas_udf("array<double>")
    def solve(hessians: pd.Series, gradients: pd.Series) -> pd.Series:
        penalized_hessians = np.stack(hessians).reshape(-1, n_terms, n_terms) + np.eye(
            n_terms
        )
        steps = np.linalg.solve(penalized_hessians, -np.stack(gradients)[..., None])
        return pd.Series(list(steps[..., 0]))

    return solve("hessian", "gradient")


def fit_odds_ratios(kills: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Fit a model per map and return the odds ratio of a T win per unit increase in each term.

    All maps take their Newton steps in the same passes, so the number of passes does not depend
    on the number of maps. If a step increases a map's loss, the fit backtracks by halving it.
    """
    counts = checkpoint(_count_by_state(kills))
    zeros = F.array_repeat(F.lit(0.0), len(TERMS))
    models = checkpoint(
        counts.groupBy("map")
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumns(
            {"weights": zeros, "step": zeros, "least_loss": F.lit(float("inf"))}
        )
    )
    model_bytes = measure_table_bytes(models)

    loss_increased = F.col("loss") > F.col("least_loss") * (1 + 1e-9)
    half_step = F.transform("step", lambda delta: delta / 2)
    direction = F.when(loss_increased, -1).otherwise(1)
    new_weights = F.zip_with(
        "weights", "step", lambda weight, delta: weight + direction * delta
    )
    for _ in range(MAX_ITERATIONS):
        models = checkpoint(
            _compute_derivatives(counts, models, model_bytes)
            .withColumn(
                "step", F.when(loss_increased, half_step).otherwise(_newton_step())
            )
            .withColumns(
                {"weights": new_weights, "least_loss": F.least("loss", "least_loss")}
            )
            .select(*models.columns)
        )
        if models.where(
            F.exists("step", lambda delta: F.abs(delta) > tolerance)
        ).isEmpty():
            term_weights = F.explode(F.map_from_arrays(F.lit(list(TERMS)), "weights"))
            terms = models.select("map", "n_rows", term_weights.alias("term", "weight"))
            return terms.select(
                "map", "term", "n_rows", F.exp("weight").alias("odds_ratio")
            )
    raise RuntimeError(f"the weights did not settle within {MAX_ITERATIONS} passes")
