"""Heatmaps and hotspot clustering of death positions on each map."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundcast.functions.game import SIDES
from roundcast.operators.lookup import join_lookup, measure_table_bytes
from roundcast.operators.sampling import SEED
from roundcast.sources.scratch import checkpoint

INIT_GRID_SIZE = 96
MAX_ITERATIONS = 200


def kill_heatmap(kills: DataFrame, cell_size: int = 256) -> DataFrame:
    """Compute deaths, share of the side's deaths and T win rate per map, side and grid cell."""
    heatmap_keys = ["map", "user_team_name"]
    valid_kills = kills.where(F.col("user_team_name").isin(*SIDES)).dropna(
        subset=["user_x", "user_y"]
    )
    cell_columns = [
        F.floor(F.col(f"user_{axis}") / cell_size).alias(f"cell_{axis}")
        for axis in "xy"
    ]
    cells = checkpoint(
        valid_kills.groupBy(*heatmap_keys, *cell_columns).agg(
            F.count("*").alias("deaths"), F.avg("t_won_round").alias("t_win_rate")
        )
    )
    totals = cells.groupBy(*heatmap_keys).agg(F.sum("deaths").alias("total"))
    share = (F.col("deaths") / F.col("total")).alias("share")
    return join_lookup(cells, totals, heatmap_keys, measure_table_bytes(totals)).select(
        *heatmap_keys, "cell_x", "cell_y", "deaths", share, "t_win_rate"
    )


def _aggregate_to_grid(points: DataFrame) -> DataFrame:
    """Bin each map's points into a fixed-size grid and return each cell's centroid and weight."""
    bounds = checkpoint(
        points.groupBy("map").agg(
            *(F.min(axis).alias(f"{axis}_low") for axis in "xy"),
            *((F.max(axis) - F.min(axis)).alias(f"{axis}_span") for axis in "xy"),
        )
    )

    def get_cell_index(axis: str) -> Column:
        normalized = F.try_divide(F.col(axis) - F.col(f"{axis}_low"), f"{axis}_span")
        return F.floor(normalized * INIT_GRID_SIZE).alias(f"cell_{axis}")

    return (
        join_lookup(points, bounds, ["map"], measure_table_bytes(bounds))
        .groupBy("map", get_cell_index("x"), get_cell_index("y"))
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("weight"))
    )


def _init_centroids(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Initialize centroids from the best of several weighted k-means++ runs on each map's grid."""

    def cluster_grid(grid: pd.DataFrame) -> pd.DataFrame:
        grid = grid.sort_values(["cell_x", "cell_y"])
        cells = (grid["x"] + 1j * grid["y"]).to_numpy()
        weights = grid["weight"].to_numpy(float)
        rng = np.random.default_rng(seed)

        def compute_costs(centroids: np.ndarray) -> np.ndarray:
            return weights * np.abs(cells[:, None] - centroids).min(axis=1) ** 2

        def run_kmeans() -> np.ndarray:
            centroids = np.empty(0, complex)
            sampling_weights = weights
            while len(centroids) < k and sampling_weights.any():
                centroids = np.append(
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                )
                sampling_weights = compute_costs(centroids)
            for _ in range(100):
                labels = np.abs(cells[:, None] - centroids).argmin(axis=1)
                member_weights = (labels == np.unique(labels)[:, None]) * weights
                centroids, previous = (member_weights * cells).sum(
                    axis=1
                ) / member_weights.sum(axis=1), centroids
                if np.array_equal(centroids, previous):
                    break
            return centroids

        best = min(
            (run_kmeans() for _ in range(5)),
            key=lambda centroids: compute_costs(centroids).sum(),
        )
        return pd.DataFrame({"map": grid["map"].iat[0], "x": best.real, "y": best.imag})

    return (
        _aggregate_to_grid(points)
        .groupBy("map")
        .applyInPandas(cluster_grid, points.schema)
    )


def _assign_points(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign points to their nearest centroid in one pass; return a row per non-empty cluster."""
    point = F.struct("x", "y")
    centroids_by_map = checkpoint(
        centroids.groupBy("map").agg(F.collect_list(point).alias("centres"))
    )

    def pair_with_distance(centroid: Column) -> Column:
        dx = F.col("x") - centroid["x"]
        dy = F.col("y") - centroid["y"]
        return F.struct(
            (dx * dx + dy * dy).alias("squared_distance"), centroid.alias("centre")
        )

    nearest = F.array_min(F.transform("centres", pair_with_distance))
    is_splittable = (F.min("x") < F.max("x")) | (F.min("y") < F.max("y"))
    return (
        join_lookup(
            points, centroids_by_map, ["map"], measure_table_bytes(centroids_by_map)
        )
        .select("map", "x", "y", F.inline(F.array(nearest)))
        .groupBy("map", "centre")
        .agg(
            F.count("*").alias("deaths"),
            F.avg("squared_distance").alias("mean_squared_distance"),
            F.struct(F.avg("x").alias("x"), F.avg("y").alias("y")).alias("mean"),
            F.when(is_splittable, F.max(point)).alias("outermost"),
        )
    )


def find_kill_hotspots(
    kills: DataFrame, k: int = 8, tolerance: float = 4.0, seed: int = SEED
) -> DataFrame:
    """Find ``k`` kill hotspots per map by running k-means on victim positions.

    All maps are clustered together. Lloyd's algorithm iterates over all points until every
    centroid is within ``tolerance`` map units of its cluster mean; good initialization keeps the
    iteration count low. If a map has fewer than ``k`` centroids, its highest-variance clusters
    are split, as long as one has at least two distinct points.
    """
    points = kills.select(
        "map", F.col("user_x").alias("x"), F.col("user_y").alias("y")
    ).dropna()
    map_window = Window.partitionBy("map")
    split_priority = map_window.orderBy(
        F.col("outermost").isNull(), F.desc("mean_squared_distance"), "centre"
    )
    should_split = F.row_number().over(split_priority) <= k - F.count("*").over(
        map_window
    )
    centroid_shift = F.hypot(
        F.col("mean.x") - F.col("centre.x"), F.col("mean.y") - F.col("centre.y")
    )

    centroids = _init_centroids(points, k, seed)
    for _ in range(MAX_ITERATIONS):
        clusters = checkpoint(
            _assign_points(points, centroids).withColumns(
                {
                    "offshoot": F.when(should_split, F.col("outermost")),
                    "hotspot": F.row_number().over(map_window.orderBy("centre")),
                }
            )
        )
        if clusters.where(
            (centroid_shift > tolerance) | F.col("offshoot").isNotNull()
        ).isEmpty():
            position = [
                F.col(f"centre.{axis}").alias(f"centre_{axis}") for axis in "xy"
            ]
            return clusters.select(
                "map", "hotspot", *position, "deaths", "mean_squared_distance"
            )
        centroids = clusters.select(
            "map", F.inline(F.array_compact(F.array("mean", "offshoot")))
        )
    raise RuntimeError(f"the hotspots did not settle within {MAX_ITERATIONS} passes")
