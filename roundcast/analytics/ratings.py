"""Player ratings from duel outcomes, using a Bradley-Terry model with a ridge penalty.

The ratings minimize the sum over duels of ``ln(1 + exp(loser - winner))`` plus half the sum of
squared ratings. There is one rating per player, so they stay in a DataFrame throughout.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundcast.extraction.participants import (
    explode_duels_by_player,
    get_distinct_duels,
)
from roundcast.operators.lookup import HotKeys, join_lookup, measure_table_bytes
from roundcast.sources.scratch import checkpoint

MAX_ITERATIONS = 500


def _with_gradient(
    players: DataFrame,
    matchups: DataFrame,
    hot_keys_by_role: Sequence[HotKeys],
    rating_bytes: int,
) -> DataFrame:
    """Add each player's ``gradient`` and share of the ``loss`` at the current ratings."""
    ratings = players.select("steamid", "rating")
    rated = matchups
    for hot_keys, name in zip(hot_keys_by_role, ("rating", "against"), strict=True):
        rated = join_lookup(
            rated,
            ratings.toDF(*hot_keys.keys, name),
            hot_keys.keys,
            rating_bytes,
            hot_keys,
        )
    rating_diff = F.col("rating") - F.col("against")
    gradient = F.col("games") / (1 + F.exp(-rating_diff)) - F.col("wins")
    loss = F.col("games") * F.log1p(F.exp(rating_diff)) - F.col("wins") * rating_diff
    both_players = F.stack(F.lit(2), "steamid", gradient, "opponent", -gradient)
    duel_terms = (
        rated.select(
            both_players.alias("steamid", "gradient"), (loss / 2).alias("loss")
        )
        .groupBy("steamid")
        .agg(F.sum("gradient").alias("gradient"), F.sum("loss").alias("loss"))
    )
    rating = F.col("rating")
    regularized = {
        "gradient": F.col("gradient") + rating,
        "loss": F.col("loss") + rating**2 / 2,
    }
    return players.join(duel_terms, "steamid").withColumns(regularized)


def fit_duel_ratings(deaths: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Fit ratings and return each player's duel kills, deaths and ``strength`` (``exp(rating)``).

    Each iteration scales a player's gradient by a curvature bound, which makes a step size of 1
    safe, and tries the longer Barzilai-Borwein step while the loss keeps decreasing. The
    Hessian is the identity plus a graph Laplacian, so no rating is further from the optimum than
    the largest gradient: stopping at ``tolerance`` bounds the error of every rating.
    """
    head_to_head = checkpoint(
        explode_duels_by_player(get_distinct_duels(deaths))
        .groupBy("steamid", "opponent")
        .agg(F.count_if("won").alias("wins"), F.count("*").alias("games"))
    )
    matchups = checkpoint(head_to_head.filter(F.col("steamid") < F.col("opponent")))
    players = checkpoint(
        head_to_head.groupBy("steamid")
        .agg(
            F.sum("wins").alias("kills"),
            (F.sum("games") - F.sum("wins")).alias("deaths"),
        )
        .withColumns(
            {"rating": F.lit(0.0), "last_move": F.lit(0.0), "last_gradient": F.lit(0.0)}
        )
    )
    rating_bytes = measure_table_bytes(players.select("steamid", "rating"))
    hot_keys_by_role = [
        HotKeys(matchups, [column]) for column in ("steamid", "opponent")
    ]

    curvature = 1 + (F.col("kills") + F.col("deaths")) / 2
    direction = F.col("gradient") / curvature
    gradient_change = F.col("gradient") - F.col("last_gradient")
    best_loss = math.inf
    for _ in range(MAX_ITERATIONS):
        players = checkpoint(
            _with_gradient(players, matchups, hot_keys_by_role, rating_bytes)
        )
        metrics = players.agg(
            F.max(F.abs("gradient")).alias("error"),
            F.sum("loss").alias("loss"),
            F.avg(direction).alias("drift"),
            F.try_divide(
                F.sum(F.col("last_move") * gradient_change),
                F.sum(gradient_change**2 / curvature),
            ).alias("long_step"),
        ).first()
        if metrics.error is None or metrics.error <= tolerance:
            return players.select(
                "steamid", "kills", "deaths", F.exp("rating").alias("strength")
            )

        step_size = (
            max(metrics.long_step or 1.0, 1.0) if metrics.loss < best_loss else 1.0
        )
        best_loss = min(best_loss, metrics.loss)
        # The optimal ratings sum to 0, so subtract the mean from the update.
        update = step_size * (metrics.drift - direction)
        players = players.select(
            "steamid",
            "kills",
            "deaths",
            (F.col("rating") + update).alias("rating"),
            update.alias("last_move"),
            F.col("gradient").alias("last_gradient"),
        )
    raise RuntimeError(f"the ratings did not settle within {MAX_ITERATIONS} passes")
