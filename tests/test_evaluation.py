"""Tests that check metrics against hand-computed values and estimates against brute force."""

import random

import numpy as np
import pytest

from roundcast.evaluation import auc_trend, bootstrap, calibration, metrics, thresholds
from roundcast.evaluation.predictions import get_evaluable_predictions
from roundcast.plans import evaluation
from roundcast.sources.tables import read_table
from tests import brute_force

SCHEMA = "model_name string, label int, probability double"
MODEL_KEYS = ["model_name"]


def test_metrics_match_hand_computed_values(spark):
    rows = [(1, 0.9), (1, 0.6), (0, 0.6), (0, 0.5), (1, 0.4), (0, 0.2), (0, 0.1)]
    actual = metrics.summarize(
        spark.createDataFrame(rows, "label int, probability double")
    ).first()
    assert (actual.tp, actual.fp, actual.fn, actual.tn) == (2, 1, 1, 3)
    assert (
        actual.auc,
        actual.f1,
        actual.accuracy,
        actual.balanced_accuracy,
    ) == pytest.approx((9.5 / 12, 2 / 3, 5 / 7, 17 / 24))


def test_selects_lowest_threshold_on_ties(spark):
    rows = [("m", label, n / 10) for n, label in enumerate([0, 1, 0, 1, 0, 1])]
    best = thresholds.find_best_threshold(
        spark.createDataFrame(rows, SCHEMA), MODEL_KEYS
    ).first()
    assert (best.threshold, best.tp, best.fp, best.fn, best.tn) == (0.0, 3, 2, 0, 1)


def test_isotonic_fit_matches_least_squares_solution(spark, messy_folder, as_if_large):
    fitted = evaluation.isotonic_calibration(spark, messy_folder).toPandas()
    prediction_log = read_table(spark, messy_folder, "prediction_log")
    assert fitted["n_rows"].sum() == get_evaluable_predictions(prediction_log).count()
    for _, curve in fitted.sort_values("probability").groupby("model_name"):
        expected = brute_force.fit_isotonic(curve["n_t_won"], curve["n_rows"])
        assert list(curve["calibrated"]) == pytest.approx(expected)


def test_isotonic_pools_merge_across_all_blocks(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(calibration, "MERGE_FAN_IN", 2)
    rng = random.Random(2)
    rows = [("m", int(rng.random() < n / 300), n / 300) for n in range(300)] + [
        ("m", 0, 1.0)
    ] * 150
    fitted = calibration.fit_isotonic_calibration(
        spark.createDataFrame(rows, SCHEMA), MODEL_KEYS
    )
    curve = fitted.toPandas().sort_values("probability")
    expected = brute_force.fit_isotonic(curve["n_t_won"], curve["n_rows"])
    assert list(curve["calibrated"]) == pytest.approx(expected)


def assert_close_to_exact_auc(trend, predictions):
    assert len(trend) == len(predictions.groupby(["model_name", "scored_on"]))
    for row in trend:
        model_rows = predictions[predictions["model_name"] == row.model_name]
        cumulative_rows = model_rows[model_rows["scored_on"] <= row.scored_on]
        exact_auc = brute_force.auc(
            cumulative_rows["probability"], cumulative_rows["label"]
        )
        assert (row.n_rows, row.auc) == (
            len(cumulative_rows),
            pytest.approx(exact_auc, abs=0.002),
        )


@pytest.mark.parametrize("tables", ["messy_folder", "small_folder"])
def test_cumulative_auc_is_within_error_bound(spark, request, tables):
    folder = request.getfixturevalue(tables)
    predictions = get_evaluable_predictions(
        read_table(spark, folder, "prediction_log"), "scored_at"
    ).toPandas()
    predictions["scored_on"] = predictions["scored_at"].dt.date
    assert_close_to_exact_auc(
        evaluation.approx_roc_auc(spark, folder).collect(), predictions
    )


def test_cumulative_auc_when_the_first_day_fits_in_one_bin(spark, monkeypatch):
    monkeypatch.setattr(auc_trend, "BIN_BITS", 3)
    first_day = [("m", int(n > 9), 0.45 + n * 1e-9, 1) for n in range(20)]
    second_day = [("m", n % 2, n / 2000, 2) for n in range(2000)]
    predictions = spark.createDataFrame(
        first_day + second_day, f"{SCHEMA}, scored_on int"
    )
    trend = auc_trend.compute_cumulative_auc(
        predictions, MODEL_KEYS, "scored_on"
    ).collect()
    assert_close_to_exact_auc(trend, predictions.toPandas())


@pytest.mark.parametrize("files_per_chunk", [4096, 3])
def test_bootstrap_matches_brute_force_resampling(spark, monkeypatch, files_per_chunk):
    monkeypatch.setattr(bootstrap, "FILES_PER_CHUNK", files_per_chunk)
    rng = np.random.default_rng(4)
    recordings = []
    for size in [90, *rng.integers(1, 25, 13)]:
        labels = rng.integers(0, 2, size)
        recordings.append(np.c_[labels, (rng.random(size) + labels * rng.random()) / 2])
    rows = [
        (model, int(label), float(score), f"{n}.dem")
        for model, n_files in [("many", 14), ("few", 9)]
        for n, recording in enumerate(recordings[:n_files])
        for label, score in recording
    ]
    predictions = spark.createDataFrame(
        [*rows, ("one", 1, 0.5, "")], f"{SCHEMA}, demo_file string"
    )
    actual = {
        row.model_name: row
        for row in bootstrap.bootstrap_auc_interval(predictions, MODEL_KEYS).collect()
    }

    def compute_auc(recording_indices):
        labels, scores = np.vstack([recordings[n] for n in recording_indices]).T
        return brute_force.auc(scores, labels)

    percentiles = np.percentile(
        [compute_auc(rng.integers(0, 14, 14)) for _ in range(8000)], [1, 5, 95, 99]
    )
    assert actual.keys() == {"many", "few"}
    assert (actual["many"].n_files, actual["many"].auc) == (
        14,
        pytest.approx(compute_auc(range(14))),
    )
    assert percentiles[0] < actual["many"].auc_low < percentiles[1]
    assert percentiles[2] < actual["many"].auc_high < percentiles[3]
    assert (actual["few"].n_files, actual["few"].auc_low, actual["few"].auc_high) == (
        9,
        None,
        None,
    )


@pytest.mark.parametrize(
    "query",
    [
        evaluation.isotonic_calibration,
        evaluation.approx_roc_auc,
        evaluation.auc_bootstrap_interval,
    ],
)
def test_empty_prediction_log_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_auc_interval_is_near_one_for_perfect_model_with_class_imbalance(spark):
    predictions = spark.range(100_000).selectExpr(
        "'m' AS model_name",
        "string(id % 50) AS demo_file",
        "id / 1e5 AS probability",
        "int(id >= 99950) AS label",
    )
    actual = bootstrap.bootstrap_auc_interval(
        predictions, MODEL_KEYS, n_resamples=200
    ).first()
    assert actual.auc == 1 and min(actual.auc_low, actual.auc_high) >= 0.9995
