"""Level-wise, histogram-based tree growth for one boosting round.

Gains and leaf values follow second-order boosting with L1 and L2 regularization (Chen and
Guestrin, 2016). Sums are always triples: row count, log loss gradient and log loss Hessian.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from roundcast.learning.histograms import (
    NO_NODE,
    Histograms,
    Packed,
    accumulate_histograms,
)
from roundcast.learning.parameters import TreeParameters

LEAF = -1
# Maximum number of nodes per histogram, regardless of tree width.
NODES_PER_PART = 128
# Below this row count, summing the rows directly is faster than histogram subtraction.
MIN_ROWS_TO_SUBTRACT = 1000

# Keeps a leaf value finite when all of its predicted probabilities are 0 or 1.
_MIN_HESSIAN = 1e-3
# With this constant per-row Hessian, a Newton step equals the mean gradient that MLlib uses.
# MLlib fits its first tree directly to the labels, which amounts to half of that step.
_FIXED_HESSIAN = 1 / 8
_INITIAL_STEP_SIZE = 1 / 2
# Up to this depth, testing all rows at every node is faster than per-row traversal.
_TOP_LEVELS = 5
# Chunk size that keeps a chain of array operations within the CPU cache.
_ROWS_IN_CACHE = 16_384


class Splits(NamedTuple):
    """Each open node's sums, and the gain, feature, cut and left-child sums of its best split."""

    totals: np.ndarray
    gains: np.ndarray
    features: np.ndarray
    cuts: np.ndarray
    left_sums: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence["Splits"]) -> "Splits":
        """Concatenate the splits computed for each of `Grove.parts`."""
        return cls(
            *(np.concatenate(column, axis=-1) for column in zip(*parts, strict=True))
        )


def _compute_derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probability = (1 + np.tanh(log_odds / 2)) / 2
    return probability - labels, probability * (1 - probability)


def _fill_exact_weights(
    weights: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    unit: int,
    first_order: bool,
) -> None:
    """Fill ``weights`` in place, quantizing Hessians so sums of up to ``unit`` rows are exact.

    This avoids cancellation error when subtracting two large, nearly equal histograms.
    ``first_order`` trees do not need Hessians.
    """
    with np.errstate(over="ignore"):
        probability = 1 / (1 + np.exp(-log_odds))
    np.subtract(probability, labels, out=weights.real)
    if first_order:
        weights.imag = unit
        return
    # Adding the largest possible sum rounds each Hessian to that sum's precision.
    max_sum = unit * (unit + 1.0)
    probability *= 1 - probability
    probability += max_sum
    np.maximum(probability, np.nextafter(max_sum, np.inf), out=probability)
    np.subtract(probability, max_sum - unit, out=weights.imag)


def coarsen_bins(stored_bins: np.ndarray, cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Map each bin in a (features, rows) array to the number of its feature's ``cuts`` below it."""
    bins = np.empty(stored_bins.shape, np.min_scalar_type(max(map(len, cuts))))
    for feature, max_bin in enumerate(stored_bins.max(axis=1, initial=0)):
        lookup = np.searchsorted(cuts[feature], np.arange(max_bin + 1)).astype(
            bins.dtype
        )
        bins[feature] = lookup.take(stored_bins[feature])
    return bins


class Rows(NamedTuple):
    """A block of rows for one model, with bins from `coarsen_bins` and a training mask.

    ``segments`` describes consecutive row ranges as (length, bagging seed) pairs.
    """

    bins: np.ndarray
    labels: np.ndarray
    log_odds: np.ndarray
    trains: np.ndarray
    segments: Sequence[tuple[int, int]]

    def for_training(self) -> "Rows":
        """Return only the training rows, preserving their bagging assignments."""
        indices = np.flatnonzero(self.trains)
        if len(indices) == len(self.trains):
            return self
        ends = np.searchsorted(
            indices, np.cumsum([length for length, _ in self.segments])
        )
        seeds = (seed for _, seed in self.segments)
        segments = list(zip(np.diff(ends, prepend=0).tolist(), seeds, strict=True))
        return Rows(*(column.take(indices, axis=-1) for column in self[:-1]), segments)


@dataclass(frozen=True)
class Grove:
    """One round's trees as flat node arrays: roots first, each right child after its left sibling.

    ``cuts`` holds the bins after which each feature may be split, and ``usable`` masks the features
    sampled for each tree. ``open_nodes`` are the leaves that the next pass will try to split.
    ``depths`` holds each tree's depth, and ``step`` is the shrinkage applied to the Newton step.
    ``first_order`` trees are least-squares fits to the gradients (Friedman, 2001), as in MLlib.

    ``subtracts`` enables histogram subtraction (Ke et al., 2017): only the smaller of two open
    siblings is summed, and the larger, the *derived* node, is their parent's histogram minus that
    sum. ``donors`` maps each derived node to its parent's position among the previous open nodes.
    """

    parameters: TreeParameters
    round_number: int
    cuts: Sequence[np.ndarray]
    usable: np.ndarray
    tree: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    sums: np.ndarray
    open_nodes: np.ndarray
    donors: np.ndarray
    depths: np.ndarray
    part_size: int
    first_order: bool = False
    subtracts: bool = False
    step: float = 1.0

    @classmethod
    def plant(
        cls,
        parameters: TreeParameters,
        round_number: int,
        cuts: Sequence[np.ndarray],
        first_order: bool = False,
        subtracts: bool = False,
    ) -> "Grove":
        """Initialize a boosting round with one unsplit root per tree."""
        n_trees = parameters.round_sizes[round_number]
        rng = np.random.default_rng([parameters.random_state, round_number])
        ranks = rng.random((n_trees, len(cuts))).argsort(axis=1)
        feature_mask = ranks < max(1, round(parameters.feature_fraction * len(cuts)))
        roots = np.arange(n_trees)
        unset = np.full(n_trees, LEAF)
        zeros = np.zeros((3, n_trees))
        nodes = {
            "feature": unset,
            "cut": unset,
            "left": unset,
            "gain": zeros[0],
            "sums": zeros,
        }
        state = {"open_nodes": roots, "donors": unset, "depths": np.zeros(n_trees, int)}
        options = {
            "part_size": NODES_PER_PART,
            "first_order": first_order,
            "subtracts": subtracts,
        }
        return cls(
            parameters,
            round_number,
            cuts,
            feature_mask,
            roots,
            **nodes,
            **state,
            **options,
        )

    @property
    def n_trees(self) -> int:
        """The number of trees. Their roots are the first nodes."""
        return len(self.usable)

    @property
    def n_parts(self) -> int:
        """The number of `parts`."""
        return math.ceil(len(self.open_nodes) / self.part_size)

    @property
    def n_cells(self) -> int:
        """An upper bound on the number of histogram cells for any set of rows."""
        trees = self.tree[self.open_nodes[self.donors == NO_NODE]]
        return int((self.usable @ np.diff(self._bin_offsets))[trees].sum())

    def outline(self) -> "Grove":
        """Return a compact copy with only the data that `histograms` and `best_splits` need."""
        downcast = {
            name: getattr(self, name).astype(np.int16)
            for name in ("tree", "feature", "cut")
        }
        empty_stats = {"gain": self.gain[:0], "sums": self.sums[:, :0]}
        return replace(self, left=self.left.astype(np.int32), **downcast, **empty_stats)

    def part(self, part_index: int) -> "Grove":
        """Return a copy restricted to one batch of at most ``part_size`` open nodes."""
        node_slice = slice(
            part_index * self.part_size, (part_index + 1) * self.part_size
        )
        return replace(
            self, open_nodes=self.open_nodes[node_slice], donors=self.donors[node_slice]
        )

    def parts(self) -> list["Grove"]:
        """Return every `part`, in ``open_nodes`` order."""
        return [self.part(part_index) for part_index in range(self.n_parts)]

    @property
    def _bin_offsets(self) -> np.ndarray:
        """Each feature's start offset within a node's cells, followed by the total cell count."""
        return np.cumsum([0, *(len(cuts) + 1 for cuts in self.cuts)])

    def _newton_step(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value for ``sums`` and twice the resulting loss reduction."""
        l1 = self.parameters.lambda_l1
        l2 = self.parameters.lambda_l2
        gradient = sums[1] - np.clip(sums[1], -l1, l1)
        if self.first_order:
            value = -gradient / (_FIXED_HESSIAN * np.maximum(sums[0], 1))
        else:
            value = -gradient / (sums[2] + (l2 + _MIN_HESSIAN))
        return value, -value * gradient

    def values(self) -> np.ndarray:
        """Return the log odds that each node would contribute as a leaf."""
        return self.step * self._newton_step(self.sums)[0]

    @cached_property
    def _routes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each node's feature, highest bin routed left, and left child. A leaf points to itself."""
        is_leaf = self.feature == LEAF
        cut = np.full(len(is_leaf), np.iinfo(np.uint16).max, np.uint16)
        for feature, cuts in enumerate(self.cuts):
            nodes = np.flatnonzero(self.feature == feature)
            cut[nodes] = np.searchsorted(cuts, self.cut[nodes])
        feature = np.where(is_leaf, 0, self.feature).astype(np.intp)
        return feature, cut, np.where(is_leaf, np.arange(len(is_leaf)), self.left)

    @cached_property
    def _to_sum(self) -> tuple[np.ndarray, np.ndarray]:
        """Each summed node's position in ``open_nodes``, and a mask of them and their ancestors."""
        positions = np.full(len(self.tree), NO_NODE)
        summed = np.flatnonzero(self.donors == NO_NODE)
        positions[self.open_nodes[summed]] = summed
        is_required = positions != NO_NODE
        internal_nodes = np.flatnonzero(self.feature != LEAF)
        left = self.left[internal_nodes]
        for _ in range(self.depths.max()):
            is_required[internal_nodes] = is_required[left] | is_required[left + 1]
        return positions, is_required

    def _top(
        self, tree: int, bins: np.ndarray, is_required: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse a tree's top levels and return the frontier nodes and each row's index in them.

        Index 0 marks rows that cannot reach a required node.
        """
        (feature, cut, left), frontier = self._routes, [tree]
        assignments = np.zeros(bins.shape[1], np.uint8)
        pending = [(tree, 0, None)]
        while pending:
            node, depth, mask = pending.pop()
            if is_required is not None and not is_required[node]:
                continue
            if left[node] == node or depth == _TOP_LEVELS:
                assignments += (
                    1 if mask is None else mask.view(np.uint8) * np.uint8(len(frontier))
                )
                frontier.append(node)
                continue
            goes_right = bins[feature[node]] > int(cut[node])
            if mask is not None:
                goes_right &= mask
            goes_left = ~goes_right if mask is None else mask ^ goes_right
            pending += (left[node] + 1, depth + 1, goes_right), (
                left[node],
                depth + 1,
                goes_left,
            )
        return np.array(frontier), assignments

    def _leaves(
        self, tree: int, bins: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return each row's leaf in one tree, continuing from the ``nodes`` reached by `_top`."""
        feature, cut, left = self._routes
        for _ in range(_TOP_LEVELS, self.depths[tree]):
            flat_indices = feature.take(nodes)
            flat_indices *= bins.shape[1]
            flat_indices += rows
            goes_right = bins.take(flat_indices) > cut.take(nodes)
            nodes = left.take(nodes)
            nodes += goes_right
        return nodes

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        """Return this round's log odds contribution per row, given bins from `coarsen_bins`."""
        values = self.values()
        rows = np.arange(bins.shape[1])
        total = np.full(len(rows), values[: self.n_trees][self.depths == 0].sum())
        for tree in np.flatnonzero(self.depths):
            frontier, assignments = self._top(tree, bins)
            if self.depths[tree] <= _TOP_LEVELS:
                total += values[frontier].take(assignments)
            else:
                total += values.take(
                    self._leaves(tree, bins, rows, frontier.take(assignments))
                )
        return total

    def joint_effect(self, rows: Rows) -> np.ndarray:
        """Return the training loss's first and second derivatives along the sum of all trees."""
        direction = self.log_odds(rows.bins)[rows.trains]
        gradients, hessians = _compute_derivatives(
            rows.labels[rows.trains], rows.log_odds[rows.trains]
        )
        return np.array(
            [(gradients * direction).sum(), (hessians * direction**2).sum()]
        )

    def shrunk(self, joint_effect: np.ndarray | None) -> "Grove":
        """Scale the fitted trees by the learning rate, or less if together they would overshoot."""
        fits_labels = self.first_order and self.round_number == 0
        step = _INITIAL_STEP_SIZE if fits_labels else self.parameters.learning_rate
        if joint_effect is not None:
            step = np.clip(-joint_effect[0] / (joint_effect[1] + _MIN_HESSIAN), 0, step)
        return replace(self, step=step)

    def _bags(self, rows: Rows) -> Iterator[np.ndarray]:
        """Yield a mask of the in-bag training rows for each tree."""
        fraction = self.parameters.bagging_fraction
        base_seed = self.parameters.random_state
        if fraction >= 1:
            yield from [rows.trains] * self.n_trees
            return
        lengths, seeds = zip(*rows.segments, strict=True)
        rngs = [
            np.random.default_rng([base_seed, self.round_number, seed])
            for seed in seeds
        ]
        train_indices = np.flatnonzero(rows.trains)
        draws = np.empty(len(train_indices), np.float32)
        draws_by_segment = np.split(
            draws, np.searchsorted(train_indices, np.cumsum(lengths)[:-1])
        )
        for _ in range(self.n_trees):
            for rng, segment_draws in zip(rngs, draws_by_segment, strict=True):
                rng.random(dtype=np.float32, out=segment_draws)
            if len(train_indices) == len(rows.trains):
                yield draws < fraction
                continue
            in_bag = np.zeros(len(rows.trains), bool)
            in_bag[train_indices] = draws < fraction
            yield in_bag

    def _open_rows(
        self, rows: Rows
    ) -> Iterator[tuple[int, range, np.ndarray | None, np.ndarray]]:
        """Yield (tree, range in ``open_nodes``, row indices, node offsets) per tree and part.

        Row indices are None when all rows are included. Node offsets locate each row's node within
        the range. Rows of derived nodes are excluded.
        """
        trees, (node_positions, is_required) = self.tree[self.open_nodes], self._to_sum
        bounds = np.searchsorted(trees, np.arange(self.n_trees + 1))
        for tree, in_bag in zip(range(trees[-1] + 1), self._bags(rows), strict=False):
            first, last = bounds[tree : tree + 2].tolist()
            if first == last:
                continue
            if in_bag is rows.trains and self.depths[tree] == 0:
                yield tree, range(first, last), None, np.zeros(len(in_bag), np.uint16)
                continue
            frontier, assignments = self._top(tree, rows.bins, is_required)
            indices = np.flatnonzero(in_bag & (assignments > 0))
            nodes = self._leaves(
                tree, rows.bins, indices, frontier.take(assignments.take(indices))
            )
            positions = node_positions.take(nodes)
            breaks = range(
                first - first % self.part_size + self.part_size, last, self.part_size
            )
            if self.depths[tree] <= _TOP_LEVELS and not breaks:
                yield tree, range(first, last), indices, positions - first
                continue
            for start, stop in zip([first, *breaks], [*breaks, last], strict=True):
                subset = np.flatnonzero((positions >= start) & (positions < stop))
                yield tree, range(start, stop), indices.take(subset), positions.take(
                    subset
                ) - start

    def rows_by_node(self, rows: Rows) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each position in ``open_nodes`` with the indices of its in-bag training rows."""
        without_subtraction = replace(self, donors=np.full_like(self.donors, NO_NODE))
        for _, span, indices, positions in without_subtraction._open_rows(rows):
            for offset, position in enumerate(span):
                mask = positions == offset
                node_rows = (
                    np.flatnonzero(mask & rows.trains)
                    if indices is None
                    else indices[mask]
                )
                yield position, node_rows

    def _weights(
        self, rows: Rows, unit: int, indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Return complex histogram weights for the rows at ``indices``, or for all rows if None.

        One addition updates all three sums: the real part is the gradient, and the imaginary part
        is the Hessian plus ``unit``, which counts the row and exceeds the total of all Hessians.
        """
        selection = slice(None) if indices is None else indices
        labels = rows.labels[selection]
        log_odds = rows.log_odds[selection]
        weights = np.empty(len(labels), complex)
        if self.subtracts:
            for start in range(0, len(labels), _ROWS_IN_CACHE):
                chunk = slice(start, start + _ROWS_IN_CACHE)
                chunk_arrays = weights[chunk], labels[chunk], log_odds[chunk]
                _fill_exact_weights(*chunk_arrays, unit, self.first_order)
        else:
            gradients, hessians = _compute_derivatives(labels, log_odds)
            weights.real, weights.imag = gradients, unit + hessians
        if indices is None:
            weights[np.flatnonzero(~rows.trains)] = 0
        return weights

    def _packed(self, rows: Rows) -> Iterator[Packed]:
        unit = max(1, np.count_nonzero(rows.trains))
        offsets = self._bin_offsets
        precomputed = None
        if self.n_trees > 1:
            rows = rows.for_training()
            precomputed = self._weights(rows, unit)
        for tree, span, indices, positions in self._open_rows(rows):
            first = span.start % self.part_size
            if first == 0:
                n_nodes = min(self.part_size, len(self.open_nodes) - span.start)
                packed = np.zeros((n_nodes, offsets[-1]), complex)
            tree_sums = packed[first : first + len(span)]
            features = np.flatnonzero(self.usable[tree])
            columns = [
                (rows.bins[i], tree_sums[:, offsets[i] : offsets[i + 1]])
                for i in features
            ]
            weights = (
                self._weights(rows, unit, indices)
                if precomputed is None
                else precomputed
            )
            accumulate_histograms(columns, weights, indices, positions)
            if first + len(span) == len(packed):
                yield packed.ravel(), unit

    def histograms(self, *blocks: Rows) -> Iterator[Histograms]:
        """Build histograms over ``blocks`` for each `part`, traversing each tree once per row."""
        by_block = map(self._packed, blocks)
        # With a single part, each block's temporary arrays can be freed before the next allocates.
        by_block = map(list, by_block) if self.n_parts == 1 else by_block
        return map(Histograms.unpacked, zip(*by_block, strict=True))

    def to_hand_down(self, histograms: Histograms, splits: Splits) -> Histograms:
        """Filter a part's `completed` histograms to the nodes that may have a derived child."""
        may_split = splits.gains > self.parameters.min_gain_to_split
        is_large = splits.totals[0] >= MIN_ROWS_TO_SUBTRACT
        can_subtract = self.subtracts and self.depths.max() + 1 < self.parameters.depth
        targets = np.where(
            may_split & is_large & can_subtract, np.arange(len(is_large)), NO_NODE
        )
        return histograms.moved(targets, int(self._bin_offsets[-1]))

    def inherited(
        self, parent_part: int, histograms: Histograms
    ) -> Iterator[tuple[int, Histograms]]:
        """Reindex a previous-level part's histograms to their derived children, yielded by part."""
        derived = np.flatnonzero(self.donors // self.part_size == parent_part)
        for part in np.unique(derived // self.part_size).tolist():
            children = derived[derived // self.part_size == part]
            targets = np.full(self.part_size, NO_NODE)
            targets[self.donors[children] % self.part_size] = children % self.part_size
            yield part, histograms.moved(targets, int(self._bin_offsets[-1]))

    def completed(self, merged: Histograms) -> Histograms:
        """Apply sibling subtraction to the total of a part's summed and `inherited` histograms."""
        derived = np.flatnonzero(self.donors != NO_NODE)
        if not len(derived):
            return merged
        targets = np.full(len(self.open_nodes), NO_NODE)
        is_right = (self.open_nodes[derived] - self.n_trees) % 2
        targets[derived + 1 - 2 * is_right] = derived
        return merged - merged.moved(targets, int(self._bin_offsets[-1]))

    def best_splits(self, histograms: Histograms) -> Splits:
        """Find the best split for each open node, given the histograms of all training rows."""
        offsets = self._bin_offsets
        n_open = len(self.open_nodes)
        nodes = histograms.cells // offsets[-1]
        cells = histograms.cells - nodes * offsets[-1]
        features = np.repeat(np.arange(len(self.cuts)), np.diff(offsets)).take(cells)
        # Group the cells by node and feature. Every non-empty bin is a split candidate.
        starts = np.flatnonzero(np.diff(nodes * len(self.cuts) + features, prepend=-1))
        sizes = np.diff(starts, append=len(cells))
        prefix_sums = np.cumulative_sum(histograms.sums, axis=1, include_initial=True)
        left = prefix_sums[:, 1:] - np.repeat(prefix_sums[:, starts], sizes, axis=1)
        right = (
            np.repeat(prefix_sums[:, starts + sizes], sizes, axis=1)
            - prefix_sums[:, 1:]
        )
        is_valid = np.minimum(left[0], right[0]) >= max(
            1, self.parameters.min_data_in_leaf
        )
        scores = is_valid * (self._newton_step(left)[1] + self._newton_step(right)[1])

        best_scores, (totals, left_sums) = np.zeros(n_open), np.zeros((2, 3, n_open))
        np.maximum.at(best_scores, nodes, scores)
        candidates = np.flatnonzero(scores == best_scores.take(nodes))
        nonempty, first_indices = np.unique(nodes[candidates], return_index=True)
        best, (feature, cut) = candidates[first_indices], np.zeros(
            (2, n_open), np.int16
        )
        totals[:, nonempty], left_sums[:, nonempty] = (
            left[:, best] + right[:, best],
            left[:, best],
        )
        feature[nonempty] = features[best]
        cut[nonempty] = np.concatenate(self.cuts).take(
            cells[best] - features[best], mode="clip"
        )
        return Splits(
            totals, best_scores - self._newton_step(totals)[1], feature, cut, left_sums
        )

    def _affordable(self, gains: np.ndarray) -> np.ndarray:
        """Select the highest-gain open nodes, subject to the minimum gain and ``num_leaves``."""
        trees = self.tree[self.open_nodes]
        order = np.lexsort((-gains, trees))
        rank = np.arange(len(order)) - np.searchsorted(trees[order], trees[order])
        leaf_budget = self.parameters.num_leaves - np.bincount(
            self.tree[self.feature == LEAF]
        )
        exceeds_min_gain = gains[order] > max(self.parameters.min_gain_to_split, 1e-9)
        return order[exceeds_min_gain & (rank < leaf_budget[trees[order]])]

    def _donors(
        self, parents: np.ndarray, sizes: np.ndarray, is_open: np.ndarray
    ) -> np.ndarray:
        """Compute the next level's ``donors`` from parent positions and child row counts."""
        parts = ((np.cumsum(is_open) - 1) // self.part_size).reshape(-1, 2)
        in_same_part = is_open.reshape(-1, 2).all(axis=1) & (parts[:, 0] == parts[:, 1])
        can_subtract = (
            self.subtracts & in_same_part & (sizes.max(axis=1) >= MIN_ROWS_TO_SUBTRACT)
        )
        parent_positions = np.full(sizes.shape, NO_NODE)
        parent_positions[can_subtract, sizes[can_subtract].argmax(axis=1)] = parents[
            can_subtract
        ]
        return parent_positions.ravel()[is_open]

    def grown(self, splits: Splits) -> "Grove":
        """Return a copy with the eligible splits applied, growing the trees by one level."""
        totals, gains, features, cuts, left_sums = splits
        selected = self._affordable(gains)
        parents = self.open_nodes[selected]
        children = len(self.tree) + np.arange(2 * len(selected))
        child_sums = np.stack(
            [left_sums[:, selected], (totals - left_sums)[:, selected]], axis=2
        )
        sums = np.hstack([self.sums, child_sums.reshape(3, -1)])
        sums[:, self.open_nodes] = totals

        def extend(
            column: np.ndarray, parent_values: np.ndarray, child_value: float
        ) -> np.ndarray:
            column = np.append(column, np.full(len(children), child_value))
            column[parents] = parent_values
            return column

        depths = self.depths + (
            np.bincount(self.tree[parents], minlength=self.n_trees) > 0
        )
        can_split = sums[0, children] >= 2 * self.parameters.min_data_in_leaf
        is_open = can_split & (depths.max() < self.parameters.depth)
        return replace(
            self,
            tree=np.append(self.tree, np.repeat(self.tree[parents], 2)),
            feature=extend(self.feature, features[selected], LEAF),
            cut=extend(self.cut, cuts[selected], LEAF),
            left=extend(self.left, children[::2], LEAF),
            gain=extend(self.gain, gains[selected], 0.0),
            sums=sums,
            open_nodes=children[is_open],
            donors=self._donors(selected, child_sums[0], is_open),
            depths=depths,
        )
