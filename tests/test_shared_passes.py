"""Compare shared-pass boosting with separate fits and a recursive reference implementation."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from roundcast.learning import shared_passes, subtrees
from roundcast.learning.boosting import with_feature_vector, with_probability
from roundcast.learning.grove import LEAF, Grove, Rows, Splits
from roundcast.learning.histograms import accumulate_histograms
from roundcast.learning.parameters import TreeParameters
from roundcast.learning.shared_passes import BinnedRows, Fit
from roundcast.learning.tree_tables import to_mllib_model
from roundcast.sources.scratch import checkpoint

RNG = np.random.default_rng(0)
FEATURE_VALUES = RNG.integers(0, 12, (900, 4)).astype(float)
LABELS = (
    FEATURE_VALUES[:, 0] * (FEATURE_VALUES[:, 1] > 4) + RNG.normal(0, 2, 900) > 3
).astype(int)
FOLDS = np.arange(900) % 3


@pytest.fixture(scope="module")
def rows(spark):
    pdf = pd.DataFrame(
        {"features": FEATURE_VALUES.tolist(), "label": LABELS, "fold": FOLDS}
    )
    return checkpoint(spark.createDataFrame(pdf).coalesce(2))


@pytest.fixture(scope="module")
def binned(rows):
    return BinnedRows(rows)


def predict_reference_tree(
    node_mask, train_mask, gradients, hessians, parameters, depth=0
):
    """Fit one tree by exhaustive split search and return its prediction for every row."""

    def newton_step(rows):
        grad_sum = gradients[rows & train_mask].sum()
        grad_sum = np.sign(grad_sum) * max(abs(grad_sum) - parameters.lambda_l1, 0)
        value = -grad_sum / (
            hessians[rows & train_mask].sum() + parameters.lambda_l2 + 0.001
        )
        return value, -value * grad_sum

    def split_gain(children):
        if (
            min((child & train_mask).sum() for child in children)
            < parameters.min_data_in_leaf
        ):
            return -np.inf
        return (
            sum(newton_step(child)[1] for child in children) - newton_step(node_mask)[1]
        )

    splits = [
        column <= threshold
        for column in FEATURE_VALUES.T
        for threshold in np.unique(column)
    ]
    children = max(
        ((node_mask & split, node_mask & ~split) for split in splits), key=split_gain
    )
    if (
        depth == parameters.max_depth
        or split_gain(children) <= parameters.min_gain_to_split
    ):
        return node_mask * newton_step(node_mask)[0]
    child_args = train_mask, gradients, hessians, parameters, depth + 1
    return sum(predict_reference_tree(child, *child_args) for child in children)


def test_multi_partition_histograms_reproduce_reference_trees(binned):
    penalties = {"lambda_l1": 0.5, "lambda_l2": 2, "min_gain_to_split": 1}
    parameters = TreeParameters(3, 0.3, max_depth=3, **penalties)
    log_odds = np.zeros(len(LABELS))
    for _ in range(parameters.n_estimators):
        probability = 1 / (1 + np.exp(-log_odds))
        derivatives = probability - LABELS, probability * (1 - probability)
        log_odds += 0.3 * predict_reference_tree(
            FOLDS >= 0, FOLDS != 1, *derivatives, parameters
        )
    actual = binned.held_out_predictions([Fit(parameters, 1)]).toPandas()
    assert list(actual["probability"]) == pytest.approx(
        1 / (1 + np.exp(-log_odds[FOLDS == 1]))
    )


def test_shared_passes_match_separate_fits(spark, rows, binned):
    base = TreeParameters(7, max_depth=2, max_bin=5, bagging_fraction=0.6, n_rounds=2)
    fits = [
        Fit(base, 0),
        Fit(base, 2),
        Fit(replace(base, feature_fraction=0.5, n_rounds=3), 0),
    ]
    shared = binned.held_out_predictions(fits).toPandas()
    for index, fit in enumerate(fits):
        model = to_mllib_model(spark, binned.fit(fit), binned.edges)
        held_out = with_feature_vector(
            rows.where(F.col("fold") == fit.held_out), F.col("features")
        )
        separate = with_probability(held_out, model).toPandas()["probability"]
        assert model.getNumTrees == 7
        assert list(
            shared.loc[shared["model"] == index, "probability"]
        ) == pytest.approx(separate)


def test_chunking_wide_levels_does_not_change_trees(binned, monkeypatch):
    fit = Fit(TreeParameters(6, max_depth=3, bagging_fraction=0.7, n_rounds=1))
    (unchunked,) = binned.fit(fit)
    monkeypatch.setattr("roundcast.learning.grove.NODES_PER_PART", 5)
    (chunked,) = binned.fit(fit)
    roots = Grove.plant(fit.parameters, 0, unchunked.cuts)
    assert [len(part.open_nodes) for part in roots.parts()] == [5, 1]
    assert (chunked.feature == unchunked.feature).all() and (
        chunked.cut == unchunked.cut
    ).all()
    assert chunked.values() == pytest.approx(unchunked.values())


def test_trees_respect_leaf_feature_and_learning_rate_limits(binned):
    limits = {"num_leaves": 5, "max_depth": 9, "feature_fraction": 0.5}
    parameters = TreeParameters(40, 0.2, n_rounds=1, **limits)
    (grove,) = binned.fit(Fit(parameters))
    is_split = grove.feature != LEAF
    assert np.bincount(grove.tree[~is_split]).tolist() == [5] * 40
    assert grove.usable[grove.tree[is_split], grove.feature[is_split]].all()
    assert (grove.usable.sum(axis=1) == 2).all() and 1 / 40 < grove.step < 0.2
    assert binned.fit(Fit(replace(parameters, learning_rate=0.01)))[0].step == 0.01


def test_rows_traverse_each_tree_once_per_level(monkeypatch):
    monkeypatch.setattr("roundcast.learning.grove.NODES_PER_PART", 3)
    parameters = TreeParameters(2, num_leaves=999, min_data_in_leaf=2, n_rounds=1)
    grove = Grove.plant(parameters, 0, [np.arange(11)] * 4)
    rows = Rows(
        FEATURE_VALUES.T.astype(np.uint8), LABELS, np.zeros(900), FOLDS != 1, [(900, 0)]
    )
    for _ in range(7):
        histograms = zip(grove.parts(), grove.histograms(rows), strict=True)
        grove = grove.grown(
            Splits.joined([part.best_splits(hist) for part, hist in histograms])
        )
    with mock.patch.object(Grove, "_top", autospec=True, side_effect=Grove._top) as top:
        assert len(list(grove.histograms(rows))) == grove.n_parts > 2
    assert top.call_count == 2
    is_leaf = grove.feature == LEAF
    expected = np.repeat(
        2 * grove.values()[is_leaf], grove.sums[0, is_leaf].astype(int)
    )
    assert np.sort(grove.log_odds(rows.bins)[rows.trains]) == pytest.approx(
        np.sort(expected)[::2]
    )


@pytest.mark.parametrize("chosen", [None, np.arange(0, 60_000, 2)])
def test_joint_accumulation_matches_per_feature_histograms(chosen):
    rng = np.random.default_rng(1)
    bin_counts = (2, 300, 7, 3, 40)
    columns = [
        (rng.integers(0, n_bins, 60_000, np.uint16), np.zeros((4, n_bins), complex))
        for n_bins in bin_counts
    ]
    row_indices = np.arange(60_000) if chosen is None else chosen
    weights = rng.normal(size=60_000) + 1j
    nodes = rng.integers(0, 5, len(row_indices))
    accumulate_histograms(columns, weights, chosen, nodes)
    for bins, histogram in columns:
        expected = np.zeros((5, histogram.shape[1]), complex)
        np.add.at(expected, (nodes, bins[row_indices]), weights[row_indices])
        assert histogram == pytest.approx(expected[:4])


def test_model_is_independent_of_task_count_and_merge_strategy(rows, monkeypatch):
    repartitioned_df = checkpoint(rows.repartition(7))
    fit = Fit(TreeParameters(4, max_depth=2, bagging_fraction=0.7, n_rounds=2), 1)
    baseline = BinnedRows(repartitioned_df).fit(fit)
    monkeypatch.setattr(shared_passes, "_MAX_ROWS_PER_TASK", 100)
    monkeypatch.setattr(shared_passes, "_MIN_TREE_ROWS_PER_TASK", 1)
    monkeypatch.setattr(shared_passes, "_MAX_UNSHUFFLED_CELLS", 0)
    for expected, actual in zip(
        baseline, BinnedRows(repartitioned_df).fit(fit), strict=True
    ):
        assert (actual.feature == expected.feature).all() and (
            actual.cut == expected.cut
        ).all()
        assert actual.values() == pytest.approx(expected.values())


@pytest.mark.parametrize(("num_leaves", "bagging_fraction"), [(25, 1.0), (999, 0.8)])
def test_deep_tree_needs_fewer_jobs_than_levels(
    spark, monkeypatch, num_leaves, bagging_fraction
):
    rng = np.random.default_rng(2)
    features = rng.random((20_000, 3))
    labels = (np.sin(9 * features).sum(axis=1) > rng.normal(size=20_000)).astype(int)
    pdf = pd.DataFrame({"features": features.tolist(), "label": labels, "fold": 0})
    binned = BinnedRows(checkpoint(spark.createDataFrame(pdf).coalesce(2)))
    fit = Fit(
        TreeParameters(1, 0.1, num_leaves, 8, 100, bagging_fraction=bagging_fraction)
    )
    with mock.patch.object(
        RDD, "collect", autospec=True, side_effect=RDD.collect
    ) as collect:
        (actual,) = binned.fit(fit)
    monkeypatch.setattr(subtrees, "MAX_ROWS_PER_NODE", 0)
    (expected,) = binned.fit(fit)
    assert collect.call_count <= 4 < expected.depths[0]
    assert (actual.feature == expected.feature).all() and (
        actual.cut == expected.cut
    ).all()
    assert actual.values() == pytest.approx(expected.values())


def test_rows_are_persisted_deserialized_with_disk_fallback(binned):
    with mock.patch.object(
        RDD, "persist", autospec=True, side_effect=RDD.persist
    ) as persist:
        binned.fit(Fit(TreeParameters(2, max_depth=1)))
    storage_levels = [call.args[1] for call in persist.call_args_list]
    assert storage_levels and all(
        level.deserialized and level.useDisk for level in storage_levels
    )
