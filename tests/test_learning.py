"""Tests for model training, saving, scoring and inspection. Workflow tests use only a few trees."""

import math

import numpy as np
import pytest

from roundcast.extraction.incremental import FeatureStore
from roundcast.extraction.kills import DEFAULT_OPTIONS
from roundcast.learning import experiments
from roundcast.learning.encoding import LABEL, CodeTables
from roundcast.learning.model import WinModel, get_latest_version_path
from roundcast.learning.parameters import TreeParameters
from roundcast.learning.promotion import retrain_and_promote
from roundcast.sources.tables import Telemetry, read_kills
from tests.compare import assert_same_rows
from tests.made_up import add_part_file, frame, make_example_match, write_tables

SMALL_MODEL_PARAMETERS = TreeParameters(n_estimators=3, max_depth=3, min_data_in_leaf=5)


def test_category_codes_follow_code_point_order_with_nulls_last(spark):
    def make_weapons_df(*names):
        return frame(spark, "processed_kills", [{"weapon": name} for name in names])

    code_tables = CodeTables.fit(
        make_weapons_df("b", "b", "a", "Z", None, "\U0001f98a", "\uff5a")
    )
    encoded = code_tables.with_codes(
        make_weapons_df("Z", "b", "\uff5a", "\U0001f98a", None, "new")
    )
    assert [row.weapon_code for row in encoded.collect()] == [0, 2, 3, 4, 5, 6]


def test_parameters_are_passed_to_estimator(spark):
    estimator = TreeParameters().estimator(n_rows=1000)
    assert (
        estimator.getMaxIter(),
        estimator.getStepSize(),
        estimator.getMaxDepth(),
    ) == (100, 0.1, 5)
    assert (
        TreeParameters(num_leaves=3000, max_depth=7).estimator(1000).getMaxDepth() == 7
    )
    assert (
        TreeParameters().suits_mllib
        and TreeParameters(num_leaves=3000, max_depth=7).suits_mllib
    )
    for unsupported_params in (
        {"num_leaves": 15, "max_depth": 7},
        {"lambda_l2": 0.4},
        {"n_rounds": 5},
    ):
        assert not TreeParameters.of(unsupported_params).suits_mllib
    with pytest.raises(ValueError, match="n_trees"):
        TreeParameters.of({"n_trees": 5})


def test_load_returns_latest_fully_saved_model(spark, messy_folder, tmp_path):
    with pytest.raises(FileNotFoundError):
        WinModel.load(spark, str(tmp_path))
    kills = read_kills(spark, messy_folder)
    WinModel.fit(kills, SMALL_MODEL_PARAMETERS).save(str(tmp_path))
    (tmp_path / "version-000002" / "codes").mkdir(parents=True)
    assert WinModel.load(spark, str(tmp_path)).trees.getNumTrees == 3
    WinModel.fit(kills, TreeParameters(n_estimators=1)).save(str(tmp_path))
    assert WinModel.load(spark, str(tmp_path)).trees.getNumTrees == 1


def test_fits_separate_model_for_each_frequent_map(spark):
    maps = ["east"] * 150 + ["west"] * 150 + ["edge"] * 20 + ["rare"] * 19 + [None] * 61
    rows = [
        {
            "row_id": i,
            "map": name,
            "user_x": float(i % 2),
            LABEL: (i + (name == "west")) % 2,
        }
        for i, name in enumerate(maps)
    ]
    predictions = experiments.predict_per_map(
        frame(spark, "processed_kills", rows), SMALL_MODEL_PARAMETERS
    )
    actual = predictions.toPandas().sort_values("row_id")
    assert list(actual["model_map"]) == [
        None if name == "rare" else name for name in maps
    ]
    assert ((actual["probability"] > 0.5) == actual[LABEL]).all()


def test_predicts_even_odds_for_map_without_training_rows(spark):
    kills = frame(spark, "processed_kills", [{"row_id": 1, "map": "only", LABEL: 1}])
    assert experiments.predict_per_map(kills).collect() == [
        (1, "only", "validation", 1, 0.5)
    ]


def test_measures_bomb_site_leakage(spark):
    rows = [
        {"row_id": i, "demo_file": f"{i // 10}.dem", "is_bomb_planted": 0}
        | {"bomb_site": i % 2, LABEL: i % 2}
        for i in range(200)
    ]
    metrics = experiments.measure_site_leakage(
        frame(spark, "processed_kills", rows), SMALL_MODEL_PARAMETERS
    )
    assert_same_rows(
        metrics.drop("log_loss"),
        [("as_recorded", 200, 0, 40, 1.0), ("known_at_kill", 200, 100, 40, 0.5)],
    )


def test_splitting_by_kill_leaks_round_labels(spark):
    rounds = [
        {
            "demo_file": f"{n // 2}.dem",
            "round": n % 2 + 2,
            "user_x": float(n),
            LABEL: n % 2,
        }
        for n in range(30)
    ]
    rows = [kill | {"row_id": i} for i, kill in enumerate(rounds * 10)]
    overfit_params = TreeParameters(
        n_estimators=1, num_leaves=2**29, min_data_in_leaf=1
    )
    metrics = experiments.measure_split_leakage(
        frame(spark, "processed_kills", rows), overfit_params
    )
    auc = dict(metrics.where("n_validation = 60").select("variant", "auc").collect())
    assert auc["by_kill"] == 1 and max(auc["by_round"], auc["by_recording"]) < 0.7


def test_retrained_model_is_promoted_only_if_better(spark, tmp_path):
    # The baseline data has no T wins, so retraining on the new matches improves the model.
    baseline_kills = frame(
        spark, "processed_kills", [{"row_id": i, LABEL: 0} for i in range(20)]
    )
    folder = write_tables(tmp_path / "in")
    model_path = f"{tmp_path}/model"
    for match_id in range(1, 7):
        for table_name, rows in make_example_match(match_id, f"{match_id}.dem").items():
            add_part_file(folder, table_name, rows)
    store = FeatureStore(spark, f"{tmp_path}/store")
    store.catch_up(Telemetry.read(spark, folder))
    WinModel.fit(baseline_kills, SMALL_MODEL_PARAMETERS).save(model_path)

    for expected_model in ("retrained", "current"):
        actual = retrain_and_promote(model_path, baseline_kills, store)
        assert_same_rows(
            actual.select("model", "n_train", "n_rows", "in_use"),
            [
                (name, n, 10, name == expected_model)
                for name, n in (("current", 20), ("retrained", 40))
            ],
        )
        assert get_latest_version_path(spark, model_path).endswith("version-000002")
