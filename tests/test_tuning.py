"""Tests for hyperparameter search spaces, search strategies and cross-validation."""

import pytest

from roundcast.evaluation.metrics import METRICS
from roundcast.plans import training
from roundcast.sources.tables import read_kills
from tests import brute_force

SMALL_MODEL_PARAMS = {"n_estimators": 2, "max_depth": 3}


class FakeCrossValidator:
    """Cross-validator stub whose loss is minimized at learning rate 0.2 and max depth 4."""

    spark = None
    folds = range(5)

    def fold_scores(self, fits, metric):
        candidates = [fit.parameters for fit in fits]
        return [
            abs(p.learning_rate - 0.2) * 10 + abs(p.max_depth - 4) / 4
            for p in candidates
        ]


def test_training_job_auc_meets_alive_count_baseline_within_tolerance(
    spark, tiny_folder
):
    kills = read_kills(spark, tiny_folder).toPandas()
    models = training.train_tuned_model(spark, tiny_folder).toPandas()
    assert sorted(models["model"]) == ["baseline", "tuned"]
    assert (models["n_train"] + models["n_validation"] == len(kills)).all()
    assert models["auc"].min() > brute_force.head_count_auc(kills) - 0.1
