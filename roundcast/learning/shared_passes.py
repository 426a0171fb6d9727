"""Train multiple boosted-tree models on one dataset, sharing each pass over the data.

MLlib runs one Spark job per level of each tree of each fit, which adds up to hundreds of thousands
in a hyperparameter search. Here the rows are binned once and cached on the executors. A single job
aggregates the histograms for one level of all trees across all models. The best splits are found
where the histograms are merged: after a shuffle, or on the driver if the cell count is small
enough. Histograms are built and merged a few nodes at a time, so their size is independent of tree
width. They are retained for one more level, so histogram subtraction can skip most of the rows.

This uses RDDs because the state consists of NumPy arrays that must stay cached between passes.
"""

import math
import pickle
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, islice
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundcast.learning import subtrees
from roundcast.learning.grove import Grove, Rows, Splits, coarsen_bins
from roundcast.learning.histograms import Histograms
from roundcast.learning.parameters import TreeParameters
from roundcast.operators.binning import bin_edges
from roundcast.operators.workers import prepare_worker
from roundcast.sources.shipping import ship_package

# Number of stored bins per feature. Each model coarsens them to at most ``max_bin`` bins.
STORED_BINS = 2048
NO_FOLD = -1

# Bagging samples per segment, so results do not depend on how segments are assigned to tasks.
_ROWS_PER_SEGMENT = 10_000
_SEGMENTS_PER_BLOCK = 12
_MIN_TREE_ROWS_PER_TASK = 250_000
_MAX_ROWS_PER_TASK = 1_500_000
_MODELS_PER_TASK = 25
# Trees in the RDD lineage are serialized with every task, so the lineage must stay short.
_ROUNDS_PER_CHECKPOINT = 25
_NODES_PER_CHECKPOINT = 20_000
_PARTS_PER_REDUCER = 32
# Up to this many cells across all tasks (28 MB) are merged on the driver, without a shuffle.
_MAX_UNSHUFFLED_CELLS = 1_000_000

# (model index, index of a part of that model's grove)
Part = tuple[int, int]
# Each part's splits and its histograms for the next level, either on the driver or in an RDD.
Level = list[tuple[Part, tuple[Splits, Histograms]]] | RDD


@dataclass(frozen=True)
class Fit:
    """A model's hyperparameters and held-out fold. See `Grove` for ``first_order``."""

    parameters: TreeParameters
    held_out: int = NO_FOLD
    first_order: bool = False


@dataclass(frozen=True)
class _Block:
    """A block of binned data, shaped (features, rows), with log odds for a subset of the models.

    If all those models share the same cuts, the bins are stored with `coarsen_bins` applied.
    """

    bins: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    segments: list[tuple[int, int]]
    log_odds: dict[int, np.ndarray]
    is_coarse: bool = False

    def bins_for(self, grove: Grove) -> np.ndarray:
        """Return the bins coarsened to the grove's cuts."""
        return self.bins if self.is_coarse else coarsen_bins(self.bins, grove.cuts)

    def rows(self, model: int, fit: Fit, grove: Grove) -> Rows:
        """Return this block's rows with the given model's bins, log odds and training mask."""
        is_train = self.folds != fit.held_out
        return Rows(
            self.bins_for(grove),
            self.labels,
            self.log_odds[model],
            is_train,
            self.segments,
        )


def _index_segments(
    partition: int, segments: Iterator[_Block]
) -> Iterator[tuple[tuple, _Block]]:
    return (((partition, index), segment) for index, segment in enumerate(segments))


def _sort_segments(numbered: Iterator[tuple[tuple, _Block]]) -> list[_Block]:
    return [segment for _, segment in sorted(numbered, key=lambda pair: pair[0])]


def _init_blocks(
    models: range, shared_cuts: Sequence[np.ndarray] | None, segments: Iterator[_Block]
) -> Iterator[_Block]:
    segments = iter(segments)
    while batch := list(islice(segments, _SEGMENTS_PER_BLOCK)):
        bins = np.hstack([block.bins for block in batch])
        yield _Block(
            bins if shared_cuts is None else coarsen_bins(bins, shared_cuts),
            np.concatenate([block.labels for block in batch]),
            np.concatenate([block.folds for block in batch]),
            [segment for block in batch for segment in block.segments],
            {model: np.zeros(bins.shape[1]) for model in models},
            is_coarse=shared_cuts is not None,
        )


def _apply_boosting_round(groves: dict[int, Grove], block: _Block) -> _Block:
    prepare_worker()
    updated_log_odds = {
        model: block.log_odds[model]
        + groves[model].log_odds(block.bins_for(groves[model]))
        for model in block.log_odds.keys() & groves.keys()
    }
    return replace(block, log_odds=block.log_odds | updated_log_odds)


def _compute_joint_effects(
    fits: Sequence[Fit], groves: dict[int, Grove], block: _Block
) -> np.ndarray:
    effects = np.zeros((len(fits), 2))
    for model in block.log_odds.keys() & groves.keys():
        effects[model] = groves[model].joint_effect(
            block.rows(model, fits[model], groves[model])
        )
    return effects


def _sum_histograms(
    fits: Sequence[Fit], growing: dict[int, Grove], partition: Iterator[_Block]
) -> Iterator[tuple[Part, Histograms]]:
    prepare_worker()
    blocks = list(partition)
    for model in growing.keys() & (blocks[0].log_odds.keys() if blocks else ()):
        grove = growing[model]
        rows = (block.rows(model, fits[model], grove) for block in blocks)
        for part_id, histograms in enumerate(grove.histograms(*rows)):
            yield (model, part_id), histograms


def _find_splits(
    growing: dict[int, Grove], summed: tuple[Part, Histograms]
) -> tuple[Part, tuple[Splits, Histograms]]:
    (model, part_id), total = summed
    part = growing[model].part(part_id)
    histograms = part.completed(total)
    splits = part.best_splits(histograms)
    return (model, part_id), (splits, part.to_hand_down(histograms, splits))


def _inherit_parent_histograms(
    growing: dict[int, Grove], above: tuple[Part, tuple[Splits, Histograms]]
) -> Iterator[tuple[Part, Histograms]]:
    (model, parent_part_id), (_, histograms) = above
    if model in growing:
        for part_id, inherited in growing[model].inherited(parent_part_id, histograms):
            yield (model, part_id), inherited


def _unpersist_level(level: Level) -> None:
    if isinstance(level, RDD):
        level.unpersist()


def _finish_tree(state: RDD, fit: Fit, grove: Grove) -> Grove:
    """Grow all remaining levels of the tree in one job. For single-model training only."""

    def key_by_node(block: _Block) -> Iterator[tuple[int, list[subtrees.Piece]]]:
        for position, piece in subtrees.pieces(grove, block.rows(0, fit, grove)):
            yield position, [piece]

    n_tasks = min(len(grove.open_nodes), state.context.defaultParallelism)
    rows_by_node = state.flatMap(key_by_node).reduceByKey(add, n_tasks)
    node_subtrees = rows_by_node.mapValues(partial(subtrees.grow, grove)).collectAsMap()
    return subtrees.attach_subtrees(
        grove, [node_subtrees[i] for i in range(len(node_subtrees))]
    )


def _iter_holdout_predictions(fits: Sequence[Fit], block: _Block) -> Iterator[tuple]:
    for model, log_odds in block.log_odds.items():
        is_held_out = block.folds == fits[model].held_out
        yield model, block.labels[is_held_out].tolist(), log_odds[is_held_out].tolist()


def _compute_quantile_edges(rows: DataFrame) -> list[np.ndarray]:
    values = rows.select(F.posexplode("features").alias("feature", "value"))
    quantiles = values.groupBy("feature").agg(bin_edges("value", STORED_BINS)).collect()
    return [np.unique(edges) for _, edges in sorted(quantiles)]


class BinnedRows:
    """Training data that is binned once and reused across fits."""

    def __init__(
        self, rows: DataFrame, edges: Sequence[np.ndarray] | None = None
    ) -> None:
        """Bin materialized, stably ordered rows with a ``features`` array, ``label`` and ``fold``.

        The bin ``edges`` default to each feature's quantiles.
        """
        self._spark = rows.sparkSession
        self._n_rows = rows.count()
        ship_package(self._spark)
        self.edges = edges = _compute_quantile_edges(rows) if edges is None else edges

        def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_SEGMENT):
                    chunk = batch.slice(start, _ROWS_PER_SEGMENT)
                    columns = (
                        chunk["features"].flatten().to_numpy().reshape(len(chunk), -1).T
                    )
                    bins = np.array(
                        list(map(np.searchsorted, edges, columns)), np.uint16
                    )
                    labels, folds = (
                        np.array(chunk[name], np.int16) for name in ("label", "fold")
                    )
                    block = _Block(
                        bins, labels, folds, [(len(chunk), zlib.crc32(bins))], {}
                    )
                    yield pa.record_batch({"block": [pickle.dumps(block)]})

        pickled = rows.mapInArrow(bin_batches, "block binary").rdd
        self._segments = pickled.map(lambda row: pickle.loads(row.block))
        n_tasks = self._whole_waves(self._spark.sparkContext.defaultParallelism)
        if pickled.getNumPartitions() > n_tasks:
            repartitioned = self._segments.mapPartitionsWithIndex(
                _index_segments
            ).partitionBy(n_tasks, sum)
            self._segments = repartitioned.mapPartitions(_sort_segments)

    def _whole_waves(self, n_cores: int) -> int:
        """Return the tasks needed, rounded up to a multiple of ``n_cores`` to avoid idle cores."""
        return n_cores * max(
            1, math.ceil(self._n_rows / (n_cores * _MAX_ROWS_PER_TASK))
        )

    def _cuts(self, max_bin: int) -> list[np.ndarray]:
        """Return evenly spaced edge indices per feature, giving at most ``max_bin`` bins."""
        edge_indices = (
            np.arange(1, max_bin) * len(edges) // max_bin for edges in self.edges
        )
        return [np.unique(cuts).astype(np.uint16) for cuts in edge_indices]

    def _deal_out(self, fits: Sequence[Fit], n_teams: int) -> tuple[RDD, int]:
        """Partition the work by rows and by models to occupy ``1 / n_teams`` of the cores.

        Returns the RDD of blocks and the number of row shards.
        """
        context = self._spark.sparkContext
        n_models = len(fits)
        n_cores = math.ceil(context.defaultParallelism / n_teams)
        n_trees = sum(max(fit.parameters.round_sizes) for fit in fits)
        max_tasks = math.ceil(self._n_rows * n_trees / _MIN_TREE_ROWS_PER_TASK)
        segments = self._segments.coalesce(
            max(2, min(self._whole_waves(n_cores), max_tasks))
        )
        min_groups = math.ceil(n_cores / segments.getNumPartitions())
        n_groups = min(
            n_models, max(min_groups, math.ceil(n_models / _MODELS_PER_TASK))
        )
        max_bin, *other_max_bins = {fit.parameters.max_bin for fit in fits}
        cuts = None if other_max_bins else self._cuts(max_bin)
        model_groups = (range(start, n_models, n_groups) for start in range(n_groups))
        rdds = [
            segments.mapPartitions(partial(_init_blocks, group, cuts))
            for group in model_groups
        ]
        return context.union(rdds), segments.getNumPartitions()

    def _best_splits(
        self,
        state: RDD,
        n_row_shards: int,
        fits: Sequence[Fit],
        growing: dict[int, Grove],
        above: Level,
    ) -> tuple[dict[Part, Splits], Level]:
        """Find splits for all open nodes in one pass. The caller must unpersist the new level."""
        histograms = state.mapPartitions(partial(_sum_histograms, fits, growing))
        find_splits = partial(_find_splits, growing)
        inherit = partial(_inherit_parent_histograms, growing)
        if n_row_shards == 1:
            return (
                histograms.map(find_splits).mapValues(itemgetter(0)).collectAsMap(),
                [],
            )
        if isinstance(above, RDD):
            histograms = histograms.union(above.flatMap(inherit))
            inherited = []
        else:
            inherited = list(chain.from_iterable(map(inherit, above)))
        if (
            n_row_shards * sum(grove.n_cells for grove in growing.values())
            <= _MAX_UNSHUFFLED_CELLS
        ):
            by_part = defaultdict(list)
            for part, sums in histograms.collect() + inherited:
                by_part[part].append(sums)
            level = [
                find_splits((part, Histograms.total(partials)))
                for part, partials in by_part.items()
            ]
            return {part: splits for part, (splits, _) in level}, level
        if inherited:
            histograms = histograms.union(state.context.parallelize(inherited, 1))
        n_parts = sum(grove.n_parts for grove in growing.values())
        n_tasks = max(state.getNumPartitions(), math.ceil(n_parts / _PARTS_PER_REDUCER))
        level = histograms.reduceByKey(add, min(n_parts, n_tasks)).map(find_splits)
        level.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return level.mapValues(itemgetter(0)).collectAsMap(), level

    def _grow_round(
        self,
        state: RDD,
        n_row_shards: int,
        fits: Sequence[Fit],
        groves: dict[int, Grove],
    ) -> None:
        parent_level: Level = []
        while models := [
            model for model, grove in groves.items() if len(grove.open_nodes)
        ]:
            if len(fits) == 1 < n_row_shards and subtrees.should_grow_subtrees(
                groves[0], n_row_shards
            ):
                groves[0] = _finish_tree(state, fits[0], groves[0])
                break
            growing = {model: groves[model].outline() for model in models}
            part_splits, level = self._best_splits(
                state, n_row_shards, fits, growing, parent_level
            )
            _unpersist_level(parent_level)
            parent_level = level
            for model, grove in growing.items():
                splits = Splits.joined(
                    [part_splits[model, i] for i in range(grove.n_parts)]
                )
                groves[model] = groves[model].grown(splits)
        _unpersist_level(parent_level)
        # Trees in the same round fit the same residuals, so shrinkage uses their joint effect.
        multi_tree = {
            model: grove for model, grove in groves.items() if grove.n_trees > 1
        }
        effects = (
            state.map(partial(_compute_joint_effects, fits, multi_tree)).sum()
            if multi_tree
            else None
        )
        for model, grove in groves.items():
            groves[model] = grove.shrunk(
                effects[model] if model in multi_tree else None
            )

    def _rounds(
        self, fits: Sequence[Fit], n_teams: int
    ) -> Iterator[tuple[dict[int, Grove], RDD]]:
        """Yield each boosting round's trees by model, and the rows with updated log odds.

        A lost partition is recomputed from the last checkpoint and the trees grown since.
        """
        cuts = {
            fit.parameters.max_bin: self._cuts(fit.parameters.max_bin) for fit in fits
        }
        (state, n_row_shards), cached, lineage_sizes = (
            self._deal_out(fits, n_teams),
            [],
            [],
        )
        try:
            for round_number in range(
                max(len(fit.parameters.round_sizes) for fit in fits)
            ):
                groves = {
                    model: Grove.plant(
                        fit.parameters,
                        round_number,
                        cuts[fit.parameters.max_bin],
                        fit.first_order,
                        subtracts=n_row_shards > 1,
                    )
                    for model, fit in enumerate(fits)
                    if round_number < len(fit.parameters.round_sizes)
                }
                cached.append(state.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                at_round_limit = len(lineage_sizes) >= _ROUNDS_PER_CHECKPOINT
                if (
                    round_number == 0
                    or at_round_limit
                    or sum(lineage_sizes) >= _NODES_PER_CHECKPOINT
                ):
                    state.checkpoint()
                    lineage_sizes.clear()
                self._grow_round(state, n_row_shards, fits, groves)
                lineage_sizes.append(sum(len(grove.tree) for grove in groves.values()))
                if round_number:
                    cached.pop(0).unpersist()
                state = state.map(partial(_apply_boosting_round, groves))
                yield groves, state
        finally:
            for rdd in cached:
                rdd.unpersist()

    def fit(self, fit: Fit) -> list[Grove]:
        """Train one model and return its trees, one `Grove` per boosting round."""
        return [groves[0] for groves, _ in self._rounds([fit], n_teams=1)]

    def held_out_predictions(self, fits: Sequence[Fit], n_teams: int = 1) -> DataFrame:
        """Return ``model`` (the fit's index), ``label`` and ``probability`` for each held-out row.

        ``n_teams`` is the number of concurrent calls on the cluster. It does not affect results.
        """
        for _, state in self._rounds(fits, n_teams):
            scored = state.flatMap(partial(_iter_holdout_predictions, fits))
        schema = "model int, label array<int>, log_odds array<double>"
        scored_df = self._spark.createDataFrame(scored, schema, verifySchema=False)
        return scored_df.select(
            "model", F.inline(F.arrays_zip("label", "log_odds"))
        ).select(
            "model", "label", (1 / (1 + F.exp(-F.col("log_odds")))).alias("probability")
        )
