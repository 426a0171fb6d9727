"""NumPy idioms for ragged and grouped data inside a task."""

from collections.abc import Iterator

import numpy as np
import pandas as pd


def compute_start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive parts begins."""
    return np.cumsum(sizes) - sizes


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and size, end to end."""
    return np.repeat(starts - compute_start_offsets(sizes), sizes) + np.arange(
        sizes.sum()
    )


def _factorize_by_hashing(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ranks, distinct = pd.factorize(keys, sort=True, size_hint=len(keys) // 16)
    rows = np.empty(len(distinct), np.int32)
    rows[ranks] = np.arange(len(keys), dtype=np.int32)
    return rows, ranks.astype(np.int32)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of each distinct 64-bit key, in unsigned order, and every row's rank in that order.

    Sorting values is many times faster than sorting rows by them. So keys are sorted with their
    row numbers in the low bits where both fit, and are otherwise cut down to the distinct ones.
    """
    keys, row_bits = keys.view(np.uint64), len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + row_bits > 64:
        return _factorize_by_hashing(keys)
    packed = keys << row_bits
    packed |= np.arange(len(keys), dtype=np.uint32)
    packed.sort()
    order = packed.astype(np.int32) & ((1 << row_bits) - 1)
    packed >>= row_bits
    is_first = np.ones(len(keys), bool)
    is_first[1:] = packed[1:] != packed[:-1]
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order[is_first], ranks


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct non-negative label, rising, with its rows in their own order."""
    if len(labels) == 0:
        return
    # NumPy sorts narrow integers by radix, in linear time.
    order = np.argsort(labels.astype(np.min_scalar_type(labels.max())), kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1):
        yield int(labels[rows[0]]), rows


def lookup_sorted_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``keys`` occur in ``sorted_keys``, and where."""
    places = np.searchsorted(sorted_keys, keys)
    rows = np.flatnonzero(places < len(sorted_keys))
    rows = rows[sorted_keys[places[rows]] == keys[rows]]
    return rows, places[rows]
