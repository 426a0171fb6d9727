"""Histograms of row counts, gradients and Hessians by tree node, feature and bin."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

# Features with few bins are bundled into a joint histogram, provided it is small relative to the
# row count and fits in the CPU cache.
_MIN_ROWS_TO_BUNDLE = 10_000
_ROWS_PER_JOINT_CELL = 4
_MAX_JOINT_CELLS = 2**15

# A feature's bin index for each row, and its output table of shape (nodes, bins).
Column = tuple[np.ndarray, np.ndarray]
# Complex sums (real: gradients, imaginary: unit * row count + Hessians), and the unit used.
Packed = tuple[np.ndarray, int]
NO_NODE = -1


@dataclass(frozen=True)
class Histograms:
    """Sparse row count, gradient and Hessian sums. Cells are indexed by node, feature and bin."""

    cells: np.ndarray
    sums: np.ndarray

    @classmethod
    def unpacked(cls, tables: Sequence[Packed]) -> "Histograms":
        """Unpack and merge the packed sums of several row blocks."""
        cells = np.flatnonzero(
            reduce(np.logical_or, (packed.imag > 0 for packed, _ in tables))
        )
        sums = np.zeros((3, len(cells)))
        for packed, unit in tables:
            values = packed.take(cells)
            n_rows = np.round(values.imag / unit)
            sums[0] += n_rows
            sums[1] += values.real
            sums[2] += values.imag - unit * n_rows
        return cls(cells.astype(np.int32), sums)

    @classmethod
    def total(cls, histograms: Sequence["Histograms"]) -> "Histograms":
        """Merge histograms by summing matching cells."""
        if len(histograms) == 1:
            return histograms[0]
        size = max(int(histogram.cells.max(initial=-1)) for histogram in histograms) + 1
        sums = np.zeros((3, size))
        for histogram in histograms:
            cells = histogram.cells.astype(np.intp)
            for total, values in zip(sums, histogram.sums, strict=True):
                np.add.at(total, cells, values.view(total.dtype))
        cells = np.flatnonzero(sums[0] > 0)
        return cls(cells.astype(np.int32), sums.take(cells, axis=1))

    def __add__(self, other: "Histograms") -> "Histograms":
        return Histograms.total([self, other])

    def __sub__(self, other: "Histograms") -> "Histograms":
        return self + Histograms(other.cells, -other.sums)

    def moved(self, targets: np.ndarray, cells_per_node: int) -> "Histograms":
        """Reindex each node's cells to its target position, dropping nodes mapped to `NO_NODE`."""
        nodes = self.cells // cells_per_node
        indices = np.flatnonzero((targets != NO_NODE).take(nodes))
        shifts = ((targets - np.arange(len(targets))) * cells_per_node).astype(np.int32)
        cells = self.cells.take(indices) + shifts.take(nodes.take(indices))
        return Histograms(cells, self.sums.take(indices, axis=1))


def _bundle_columns(columns: Iterable[Column], max_bins: int) -> list[list[Column]]:
    """Bundle columns up to ``max_bins`` bin combinations. Larger columns get their own bundle."""
    bundles, sizes = [], []
    for column in sorted(columns, key=lambda column: -column[1].shape[1]):
        n_bins = column[1].shape[1]
        if sizes and min(sizes) * n_bins <= max_bins:
            smallest = sizes.index(min(sizes))
            bundles[smallest].insert(0, column)
            sizes[smallest] *= n_bins
        else:
            bundles.append([column])
            sizes.append(n_bins)
    return bundles


def accumulate_histograms(
    columns: Sequence[Column],
    weights: np.ndarray,
    indices: np.ndarray | None,
    nodes: np.ndarray,
) -> None:
    """Fill each column's table with the summed weights of the rows at ``indices`` (all if None).

    ``nodes`` holds those rows' node indices in the tables. Rows past the last node are ignored.
    ``weights`` may cover either all rows or only the selected ones.
    """
    n_nodes = len(columns[0][1])
    n_slots = max(n_nodes, int(nodes.max(initial=0)) + 1)
    max_cells = min(
        (len(nodes) - _MIN_ROWS_TO_BUNDLE) // _ROWS_PER_JOINT_CELL, _MAX_JOINT_CELLS
    )
    weights = weights if len(weights) == len(nodes) else weights.take(indices)
    nodes = nodes.astype(np.uint16, copy=False)
    if indices is not None and 2 * len(indices) < len(columns[0][0]):
        columns, indices = [
            (bins.take(indices), table) for bins, table in columns
        ], None
    for bundle in _bundle_columns(columns, max_cells // n_slots):
        n_bins = math.prod(table.shape[1] for _, table in bundle)
        joint_bins = bundle[0][0]
        for bins, table in bundle[1:]:
            joint_bins = joint_bins * np.uint16(table.shape[1]) + bins
        cells = nodes * np.min_scalar_type(n_slots * n_bins).type(n_bins)
        cells += joint_bins if indices is None else joint_bins.take(indices)
        joint_sums = np.zeros(n_slots * n_bins, complex)
        np.add.at(joint_sums, cells.astype(np.intp), weights)
        joint_sums = joint_sums[: n_nodes * n_bins]
        for _, table in bundle[:-1]:
            joint_sums = joint_sums.reshape(*table.shape, -1)
            table[:], joint_sums = joint_sums.sum(axis=2), joint_sums.sum(axis=1)
        bundle[-1][1][:] = joint_sums.reshape(n_nodes, -1)
