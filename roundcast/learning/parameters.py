"""Boosted-tree hyperparameters, named as in common histogram-based boosting libraries."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any

from pyspark.ml.classification import GBTClassifier

from roundcast.operators.sampling import SEED


@dataclass(frozen=True)
class TreeParameters:
    """Gradient boosting hyperparameters. The defaults are the untuned baseline.

    ``n_rounds`` divides the trees into at most that many boosting rounds. Trees in a round are
    grown in parallel and share passes over the data. With 0, each round has one tree.
    """

    n_estimators: int = 100
    learning_rate: float = 0.1
    num_leaves: int = 31
    max_depth: int = -1
    min_data_in_leaf: int = 20
    max_bin: int = 255
    lambda_l1: float = 0.0
    lambda_l2: float = 0.0
    min_gain_to_split: float = 0.0
    bagging_fraction: float = 1.0
    feature_fraction: float = 1.0
    n_rounds: int = 0
    random_state: int = SEED

    @classmethod
    def of(cls, overrides: Mapping[str, Any] | None) -> "TreeParameters":
        """Apply ``overrides`` to the defaults. Raise `ValueError` for unknown names."""
        overrides = overrides or {}
        unknown = overrides.keys() - {field.name for field in fields(cls)}
        if unknown:
            raise ValueError(f"unknown tree parameters: {sorted(unknown)}")
        return cls(**overrides)

    @property
    def depth(self) -> int:
        """``max_depth`` if set, otherwise the minimum depth that allows ``num_leaves`` leaves."""
        return (
            self.max_depth
            if self.max_depth > 0
            else math.ceil(math.log2(self.num_leaves))
        )

    @property
    def round_sizes(self) -> list[int]:
        """The number of trees in each boosting round."""
        n_rounds = min(self.n_rounds or self.n_estimators, self.n_estimators)
        return [(self.n_estimators + i) // n_rounds for i in range(n_rounds)]

    @property
    def suits_mllib(self) -> bool:
        """Whether MLlib can fit this: no multi-tree rounds, L1/L2 penalties or partial levels."""
        has_unsupported_params = self.n_rounds or self.lambda_l1 or self.lambda_l2
        return not has_unsupported_params and 2 ** (self.depth - 1) < self.num_leaves

    @property
    def is_exhaustive(self) -> bool:
        """Whether training uses no row or feature subsampling and no minimum split gain."""
        return (
            self.bagging_fraction == self.feature_fraction == 1
            and not self.min_gain_to_split
        )

    def estimator(self, n_rows: int) -> GBTClassifier:
        """Build the MLlib estimator for a training set of ``n_rows`` rows.

        ``min_gain_to_split`` is a loss reduction summed over rows. MLlib's gain is a per-row
        reduction in gradient variance, which is 4/n of that for probabilities near 0.5.
        """
        return GBTClassifier(
            maxIter=self.n_estimators,
            stepSize=self.learning_rate,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_data_in_leaf,
            maxBins=self.max_bin,
            minInfoGain=4 * self.min_gain_to_split / (n_rows * self.bagging_fraction),
            subsamplingRate=self.bagging_fraction,
            featureSubsetStrategy=str(float(self.feature_fraction)),
            seed=self.random_state,
        )
