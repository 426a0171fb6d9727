"""Exact Shapley values for boosted trees (Lundberg et al., 2020), computed per leaf.

The value of a feature subset is the model output when splits on those features follow the row and
all other splits average their branches, weighted by training row count. A leaf's contribution is a
product with one factor per feature on its path, so its Shapley values are integrals of
polynomials, which Gauss-Legendre quadrature evaluates exactly.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from roundcast.learning.boosting import feature_array
from roundcast.learning.model import WinModel, get_latest_version_path
from roundcast.learning.tree_tables import read_nodes
from roundcast.sources.shipping import ship_package


@dataclass(frozen=True)
class Leaf:
    """A leaf's value and the interval ``(low, high]`` of each feature on its decision path.

    ``shares`` holds the fraction of training rows that pass each feature's splits.
    """

    value: float
    features: list[int]
    lows: np.ndarray
    highs: np.ndarray
    shares: np.ndarray


def _leaves(nodes: dict[int, Row], node: Row, path: dict[int, tuple]) -> Iterator[Leaf]:
    if node.left < 0:
        yield Leaf(
            node.value,
            list(path),
            *np.array([*path.values()]).reshape(-1, 3).T[:, :, None],
        )
        return
    low, high, share = path.get(node.feature, (-np.inf, np.inf, 1.0))
    threshold = node.threshold
    intervals = {
        node.left: (low, min(high, threshold)),
        node.right: (max(low, threshold), high),
    }
    for child, interval in intervals.items():
        path_entry = (*interval, share * nodes[child].n_rows / node.n_rows)
        yield from _leaves(nodes, nodes[child], path | {node.feature: path_entry})


def extract_leaves(nodes: Sequence[Row]) -> list[Leaf]:
    """Extract the leaves of every tree from the rows returned by `read_nodes`."""
    trees = defaultdict(dict)
    for node in nodes:
        trees[node.tree][node.id] = node
    return [
        leaf for _, tree in sorted(trees.items()) for leaf in _leaves(tree, tree[0], {})
    ]


def compute_shapley_values(leaves: Sequence[Leaf], values: np.ndarray) -> np.ndarray:
    """Compute each feature's effect on each row's log odds. Both arrays are (features, rows)."""
    max_path_features = max(len(leaf.features) for leaf in leaves)
    points, weights = np.polynomial.legendre.leggauss(max_path_features // 2 + 1)
    effects = np.zeros_like(values)
    for leaf in leaves:
        path_values = values[leaf.features]
        deltas = ((leaf.lows < path_values) & (path_values <= leaf.highs)) - leaf.shares
        integral = 0
        for point, weight in zip((points + 1) / 2, weights / 2, strict=True):
            factors = leaf.shares + point * deltas
            integral += weight * leaf.value * factors.prod(axis=0) / factors
        effects[leaf.features] += deltas * integral
    return effects


def explain(model_path: str, df: DataFrame) -> DataFrame:
    """Add a saved model's ``probability``, ``log_odds`` and per-feature Shapley values.

    ``log_odds`` is ``base_log_odds`` (the training mean) plus the ``<feature>_effect`` columns.
    """
    spark = df.sparkSession
    ship_package(spark)
    model = WinModel.load(spark, model_path)
    columns = model.codes.columns
    leaves = extract_leaves(
        read_nodes(
            spark, f"{get_latest_version_path(spark, model_path)}/trees"
        ).collect()
    )
    base_log_odds = F.lit(
        float(sum(leaf.value * leaf.shares.prod() for leaf in leaves))
    )

    @F.arrow_udf("array<double>")
    def compute_effects(features: pa.Array) -> pa.Array:
        values = features.flatten().to_numpy().reshape(len(features), -1)
        effects = compute_shapley_values(leaves, values.T.copy()).T.ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(effects) + 1, values.shape[1]), effects
        )

    effects = F.col("_effects")
    log_odds = F.aggregate(effects, base_log_odds, lambda acc, effect: acc + effect)
    encoded_df = model.codes.with_features(df)
    return encoded_df.withColumn(
        "_effects", compute_effects(feature_array(columns))
    ).select(
        *df.columns,
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
        log_odds.alias("log_odds"),
        base_log_odds.alias("base_log_odds"),
        *(
            effects[i].alias(f"{name}_effect")
            for i, name in enumerate(columns.features)
        ),
    )
