"""Finish a deep tree in one shuffle once its open nodes are small (Panda et al., 2009).

At deep levels, the histograms are larger than the rows they aggregate. Each open node's rows are
then shuffled to a single task, which grows that node's entire subtree locally. The result is the
same as growing the tree with one pass per level.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np

from roundcast.learning.grove import LEAF, Grove, Rows, Splits
from roundcast.operators.workers import prepare_worker

MAX_ROWS_PER_NODE = 200_000
_MIN_NODES = 4
# A shuffle takes as long as two passes.
_MIN_LEVELS = 4

# The bins, labels and log odds for a subset of a node's rows.
Piece = tuple[np.ndarray, np.ndarray, np.ndarray]


def _remaining_depth(grove: Grove) -> int:
    return grove.parameters.depth - int(grove.depths.max())


def should_grow_subtrees(grove: Grove, n_row_shards: int) -> bool:
    """Check for a single tree with small open nodes and fewer rows than future histogram cells."""
    node_sizes = grove.sums[0, grove.open_nodes]
    n_levels = _remaining_depth(grove)
    if grove.n_trees > 1 or len(node_sizes) < _MIN_NODES or n_levels < _MIN_LEVELS:
        return False
    n_cells = n_row_shards * grove.n_cells * 2**n_levels
    return node_sizes.max() <= MAX_ROWS_PER_NODE and node_sizes.sum() <= n_cells


def pieces(grove: Grove, rows: Rows) -> Iterator[tuple[int, Piece]]:
    """Group rows by their node's position in ``open_nodes``."""
    for position, idx in grove.rows_by_node(rows):
        yield position, (
            rows.bins.take(idx, axis=1),
            rows.labels[idx],
            rows.log_odds[idx],
        )


def grow(grove: Grove, node_pieces: Sequence[Piece]) -> Grove:
    """Grow an open node's subtree from all its rows. `attach_subtrees` enforces the leaf limit."""
    prepare_worker()
    columns = zip(*node_pieces, strict=True)
    bins, labels, log_odds = (np.concatenate(column, axis=-1) for column in columns)
    rows = Rows(bins, labels, log_odds, np.ones(len(labels), bool), segments=[])
    overrides = {
        "max_depth": _remaining_depth(grove),
        "num_leaves": len(labels),
        "bagging_fraction": 1.0,
    }
    root = Grove.plant(
        replace(grove.parameters, **overrides), grove.round_number, grove.cuts
    )
    subtree = replace(root, usable=grove.usable, first_order=grove.first_order)
    while len(subtree.open_nodes):
        by_part = zip(subtree.parts(), subtree.histograms(rows), strict=True)
        subtree = subtree.grown(
            Splits.joined([part.best_splits(hist) for part, hist in by_part])
        )
    return subtree


def attach_subtrees(grove: Grove, subtrees: Sequence[Grove]) -> Grove:
    """Attach a subtree to each open node, level by level, up to the leaf limit."""
    sums, gain, feature, cut = (
        np.concatenate([getattr(subtree, name) for subtree in subtrees], axis=-1)
        for name in ("sums", "gain", "feature", "cut")
    )
    sources = np.cumsum([0, *(len(subtree.tree) for subtree in subtrees[:-1])])
    left = np.concatenate(
        [
            subtree.left + offset
            for subtree, offset in zip(subtrees, sources, strict=True)
        ]
    )
    while len(parents := grove.open_nodes):
        split_fields = (
            gain[sources],
            feature[sources],
            cut[sources],
            sums[:, left[sources]],
        )
        grove = grove.grown(Splits(sums[:, sources], *split_fields))
        is_split = grove.left[parents] != LEAF
        source_by_node = np.zeros(len(grove.tree), int)
        for side in (0, 1):
            source_by_node[grove.left[parents[is_split]] + side] = (
                left[sources[is_split]] + side
            )
        sources = source_by_node[grove.open_nodes]
    return grove
