"""Exact-size random splits that are independent of partitioning and row order.

Rows are pseudo-randomly ordered by a seeded hash of their key. Instead of sorting the table by that
hash, a few histogram passes over the key column find the hash cutoffs. Each row is then assigned to
a split by comparing its hash to the cutoffs, so the table itself is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundcast.operators.ordered import BLOCK, sum_before, with_range_blocks
from roundcast.sources.scratch import checkpoint

SEED = 42
VALIDATION_FRACTION = 0.2
N_FOLDS = 5
TRAIN, VALIDATION = "train", "validation"
# Each pass resolves 12 more bits of the hash, so it returns at most 4,096 counts per cutoff.
_PASS_SHIFTS = (52, 40, 28, 16, 4, 0)


@dataclass
class _CutoffSearch:
    """Search state for the ``rank``-th smallest of a stratum's hashes in ``[low, high]``."""

    stratum: object
    rank: int
    low: int = -(2**63)
    high: int = 2**63 - 1
    found: bool = False

    def narrow(self, buckets: Sequence[tuple[int, int, int]]) -> None:
        """Narrow the range to the target hash's bucket, given sorted (low, high, count) tuples."""
        for low, high, count in buckets:
            if low < self.low:
                continue
            if self.rank <= count:
                self.low, self.high = low, high
                self.found = self.rank == count or low == high
                return
            self.rank -= count


def shuffle_key(key: str | Sequence[str], seed: int) -> Column:
    """Return a seeded 64-bit hash of the key column(s) for reproducible random ordering."""
    return F.xxhash64(F.lit(seed), *([key] if isinstance(key, str) else key))


def _compute_histograms(
    hashes: DataFrame, shift: int
) -> dict[object, list[tuple[int, int, int]]]:
    buckets = hashes.groupBy("stratum", F.shiftright("hash", shift)).agg(
        F.min("hash"), F.max("hash"), F.count("*")
    )
    histograms = defaultdict(list)
    for stratum, _, low, high, count in buckets.collect():
        histograms[stratum].append((low, high, count))
    return {stratum: sorted(histogram) for stratum, histogram in histograms.items()}


def _find_cutoffs(
    hashes: DataFrame, fractions: Sequence[Fraction]
) -> list[_CutoffSearch]:
    """Find the ``ceil(fraction * n)``-th smallest hash for each stratum and fraction."""
    histograms = _compute_histograms(hashes, _PASS_SHIFTS[0])
    cutoffs = [
        _CutoffSearch(
            stratum, math.ceil(fraction * sum(count for _, _, count in buckets))
        )
        for stratum, buckets in histograms.items()
        for fraction in fractions
    ]
    for cutoff in cutoffs:
        cutoff.narrow(histograms[cutoff.stratum])
    for shift in _PASS_SHIFTS[1:]:
        unresolved = [cutoff for cutoff in cutoffs if not cutoff.found]
        if not unresolved:
            break
        in_search_range = F.lit(False)
        for cutoff in unresolved:
            in_stratum = F.col("stratum") == cutoff.stratum
            in_search_range |= in_stratum & F.col("hash").between(
                cutoff.low, cutoff.high
            )
        histograms = _compute_histograms(hashes.filter(in_search_range), shift)
        for cutoff in unresolved:
            cutoff.narrow(histograms[cutoff.stratum])
    return cutoffs


def _count_cutoffs_exceeded(
    cutoffs: Sequence[_CutoffSearch], stratum: Column, key_hash: Column
) -> Column:
    exceeded = (
        ((stratum == cutoff.stratum) & (key_hash > cutoff.high)).cast("int")
        for cutoff in cutoffs
    )
    return sum(exceeded, F.lit(0))


def _with_holdout(
    df: DataFrame, sampling_units: DataFrame, key_hash: Column, fraction: float
) -> DataFrame:
    if not 0 < fraction < 1:
        raise ValueError(
            f"the validation share must lie between 0 and 1, not {fraction}"
        )
    stratum = F.lit(True)
    hashes = sampling_units.select(stratum.alias("stratum"), key_hash.alias("hash"))
    is_held_out = (
        _count_cutoffs_exceeded(
            _find_cutoffs(hashes, [Fraction(str(fraction))]), stratum, key_hash
        )
        == 0
    )
    return df.withColumn("split", F.when(is_held_out, VALIDATION).otherwise(TRAIN))


def with_holdout(
    df: DataFrame,
    key: str = "row_id",
    fraction: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: 'validation' for exactly ``ceil(fraction * n)`` rows, else 'train'.

    ``key`` must be unique.
    """
    return _with_holdout(df, df, shuffle_key(key, seed), fraction)


def with_group_holdout(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Like `with_holdout`, but hold out whole groups, sampled with equal probability."""
    groups = checkpoint(df.select(*keys).distinct())
    return _with_holdout(df, groups, shuffle_key(keys, seed), fraction)


def with_stratified_folds(
    df: DataFrame,
    label_col: str,
    key: str = "row_id",
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based ``fold``. Within each 0/1 class, fold sizes differ by at most one row."""
    if n_folds < 2:
        raise ValueError(f"at least two folds are needed, not {n_folds}")
    stratum = F.col(label_col).eqNullSafe(1)
    key_hash = shuffle_key(key, seed)
    hashes = df.select(stratum.alias("stratum"), key_hash.alias("hash"))
    cutoffs = _find_cutoffs(
        hashes, [Fraction(fold, n_folds) for fold in range(1, n_folds)]
    )
    return df.withColumn("fold", _count_cutoffs_exceeded(cutoffs, stratum, key_hash))


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add ``row_id``, a unique surrogate key assigned in content hash order.

    Exact duplicates get consecutive IDs and are distributed across tasks to avoid skew.
    """
    content_hash = F.xxhash64(F.to_json(F.struct(*df.columns)))
    # The `_copy` tiebreaker depends on row order, so checkpoint it before using it in a shuffle.
    hashed = checkpoint(
        df.withColumns(
            {"_content": content_hash, "_copy": F.monotonically_increasing_id()}
        )
    )
    sort_cols = "_content", "_copy"
    ordered = with_range_blocks(hashed, *sort_cols).sortWithinPartitions(*sort_cols)
    monotonic_id = F.monotonically_increasing_id().alias("_serial")
    # Monotonic IDs are consecutive within a block, so one offset per block removes all gaps.
    numbered = checkpoint(ordered.select(*df.columns, BLOCK, monotonic_id))
    blocks = numbered.groupBy(BLOCK).agg(
        F.count("*").alias("n"), F.min("_serial").alias("first")
    )
    offset = sum_before(F.col("n"), [], [BLOCK]) - F.col("first")
    offsets = checkpoint(blocks.select(BLOCK, offset.alias("_shift")))
    row_id = (F.col("_serial") + F.col("_shift")).alias("row_id")
    return numbered.join(F.broadcast(offsets), BLOCK, "left").select(
        row_id, *df.columns
    )
