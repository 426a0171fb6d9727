"""Tests that deriving the larger sibling's histogram by subtraction leaves trees unchanged."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from roundcast.learning import grove as groves
from roundcast.learning import shared_passes
from roundcast.learning.grove import Grove, Rows
from roundcast.learning.parameters import TreeParameters
from roundcast.learning.shared_passes import BinnedRows, Fit
from roundcast.sources.scratch import checkpoint

N_ROWS = 30_000
RNG = np.random.default_rng(3)
BINS = RNG.integers(0, 20, (3, N_ROWS), np.uint8)
LABELS = (np.sin(BINS / 3).sum(axis=0) > RNG.normal(size=N_ROWS)).astype(int)
ROWS = Rows(
    BINS, LABELS, RNG.normal(size=N_ROWS), np.arange(N_ROWS) % 5 > 0, [(N_ROWS, 0)]
)
ROOT = Grove.plant(TreeParameters(), 0, [np.arange(19)] * 3, subtracts=True)


def build_second_level():
    """Return the root's children and their histograms before and after subtraction."""
    (root_histogram,) = ROOT.histograms(ROWS)
    children = ROOT.grown(ROOT.best_splits(root_histogram))
    (aggregated,), ((_, inherited),) = children.histograms(ROWS), children.inherited(
        0, root_histogram
    )
    return children, aggregated, children.completed(aggregated + inherited)


@pytest.fixture(scope="module")
def binned(spark):
    features = BINS.T.astype(float).tolist()
    folds = np.arange(N_ROWS) % 5
    training_pdf = pd.DataFrame({"features": features, "label": LABELS, "fold": folds})
    return BinnedRows(checkpoint(spark.createDataFrame(training_pdf).coalesce(2)))


def test_child_level_aggregates_at_most_half_the_rows():
    _, aggregated, completed = build_second_level()
    assert (
        2 * aggregated.sums[0].sum() <= completed.sums[0].sum() == 3 * ROWS.trains.sum()
    )


@pytest.mark.parametrize("unshuffled_cells", [0, 500, 10**6])
def test_subtraction_preserves_trees_with_or_without_shuffle(
    binned, monkeypatch, unshuffled_cells
):
    fit = Fit(
        TreeParameters(3, max_depth=4, bagging_fraction=0.8, n_rounds=1), held_out=0
    )
    with monkeypatch.context() as patch:
        patch.setattr(groves, "MIN_ROWS_TO_SUBTRACT", N_ROWS)
        (expected,) = binned.fit(fit)
    monkeypatch.setattr(groves, "NODES_PER_PART", 5)
    monkeypatch.setattr(shared_passes, "_MAX_UNSHUFFLED_CELLS", unshuffled_cells)
    (actual,) = binned.fit(fit)
    assert actual.subtracts and (actual.sums[0] == expected.sums[0]).all()
    assert (actual.feature == expected.feature).all() and (
        actual.cut == expected.cut
    ).all()
    assert actual.values() == pytest.approx(expected.values(), abs=1e-12)


def test_subtracted_counts_and_hessians_are_exact():
    children, _, actual = build_second_level()
    (expected,) = replace(children, donors=np.full(2, -1)).histograms(ROWS)
    assert (actual.cells == expected.cells).all() and (
        actual.sums[::2] == expected.sums[::2]
    ).all()
    assert actual.sums[1] == pytest.approx(expected.sums[1], abs=1e-9)


def test_chunked_weights_are_stable_for_extreme_log_odds(monkeypatch):
    monkeypatch.setattr(groves, "_ROWS_IN_CACHE", 7001)
    rows = ROWS._replace(log_odds=np.append(ROWS.log_odds[:-2], [-1000, 1000]))
    with np.errstate(over="raise", invalid="raise"):
        (actual,) = ROOT.histograms(rows)
    (expected,) = replace(ROOT, subtracts=False).histograms(rows)
    assert actual.sums == pytest.approx(expected.sums)


def test_first_order_trees_skip_hessian_sums():
    (actual,), (expected,) = replace(ROOT, first_order=True).histograms(
        ROWS
    ), ROOT.histograms(ROWS)
    assert (actual.sums[:2] == expected.sums[:2]).all() and not actual.sums[2].any()
