"""Tests for the steps that run before retraining."""

from threading import Barrier

import pytest

from roundcast.extraction.incremental import FeatureStore
from roundcast.plans import training


def test_extraction_runs_concurrently_with_baseline_fit_and_propagates_errors(
    spark, empty_folder, monkeypatch
):
    barrier = Barrier(2, timeout=60)

    def fail_catch_up(store, telemetry):
        barrier.wait()
        raise OSError("the store is full")

    monkeypatch.setattr(FeatureStore, "catch_up", fail_catch_up)
    monkeypatch.setattr(training, "_saved_baseline", lambda *_: barrier.wait())
    with pytest.raises(OSError, match="the store is full"):
        training.retrain_and_promote(spark, empty_folder)
