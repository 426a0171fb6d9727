"""Hamming similarity search over 64-bit fingerprints using the generalised pigeonhole principle.

Split the bits into m partitions and assign thresholds of at least -1 that sum to d - m + 1. Two
fingerprints within distance d are then within the threshold of at least one partition (Qin et al.,
"GPH: Similarity Search in Hamming Space", 2018). Grouping correlated bits into one partition
exposes its hot keys, and thresholds are chosen per fingerprint to avoid them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundcast.llm.arrays import groups, concat_ranges
from roundcast.sources.scratch import stage

N_BITS = 64
MAX_BUCKET_SIZE = 1024

_HISTOGRAM_BITS = 12
_ENTRIES_PER_TASK = 2_000_000
_CANDIDATES_PER_STEP = 1_000_000
_ENTRIES_SCHEMA = "partition int, key bigint, fingerprint bigint, is_probe boolean"
_EDGES_SCHEMA = "first bigint, second bigint"


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, N_BITS)


def _build_flip_masks(bits: list[int], radius: int) -> np.ndarray:
    """Return all bitmasks with up to ``radius`` of the given bits set."""
    subsets = (
        subset for size in range(radius + 1) for subset in combinations(bits, size)
    )
    return np.array(
        [sum(1 << bit for bit in subset) for subset in subsets], np.uint64
    ).view(np.int64)


def _sum_over_batches(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-shape count arrays that ``count_fn`` returns for each batch's bit matrix."""
    total = count_fn(np.zeros((0, N_BITS), np.uint8)).astype(np.int64)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(unpack_bits(batch[0].to_numpy())) for batch in batches), total
        ).ravel()
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": indices, "n": counts[indices].astype(np.int64)})

    partial_sums = fingerprints.mapInArrow(
        compute_partial_sums, "cell bigint, n bigint"
    )
    indices, counts = partial_sums.groupBy("cell").sum("n").toArrow().columns
    total.flat[indices.to_numpy()] = counts.to_numpy()
    return total


def group_correlated_bits(
    cooccurrence: np.ndarray, n_rows: int, n_partitions: int
) -> list[list[int]]:
    """Greedily group the most correlated bits into partitions of near-equal width."""
    mean = np.diag(cooccurrence) / max(1, n_rows)
    stddev = np.sqrt(mean * (1 - mean)) + 1e-12
    covariance = cooccurrence / max(1, n_rows) - np.outer(mean, mean)
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(abs_corr, 0)
    unassigned, partitions = list(range(N_BITS)), []
    for remaining in range(n_partitions, 0, -1):
        width = len(unassigned) // remaining
        bits = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(bits) < width:
            bits.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, bits)].sum(axis=1).argmax())
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each query's minimum-cost thresholds with no false negatives by dynamic programming.

    ``costs[partition, query, units]`` is the cost of the threshold ``units - 1``. The units across
    all partitions must sum to the last index, which is the maximum distance plus one.
    """
    n_partitions, n_queries, n_choices = costs.shape
    budget, units = np.ogrid[:n_choices, :n_choices]
    min_cost = np.where(np.arange(n_choices) == 0, 0.0, np.full((n_queries, 1), np.inf))
    choices = []
    for cost in costs:
        totals = np.where(
            units <= budget, min_cost[:, budget - units] + cost[:, None, :], np.inf
        )
        choices.append(totals.argmin(axis=2))
        min_cost = totals.min(axis=2)
    thresholds = np.empty((n_partitions, n_queries), np.int64)
    remaining = np.full(n_queries, n_choices - 1)
    for partition in reversed(range(n_partitions)):
        allocated = choices[partition][np.arange(n_queries), remaining]
        thresholds[partition], remaining = allocated - 1, remaining - allocated
    return thresholds


def _split_into_sections(bits: list[int]) -> list[np.ndarray]:
    """Split a partition's bits into sections narrow enough for a full histogram."""
    return np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))


def _pack_section_bits(bit_matrix: np.ndarray, section: np.ndarray) -> np.ndarray:
    return bit_matrix[:, section] @ (1 << np.arange(len(section)))


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and their per-section histograms, computed over all fingerprints."""

    n_rows: int
    max_distance: int
    partitions: list[list[int]]
    histograms: np.ndarray

    @classmethod
    def fit(cls, fingerprints: DataFrame, max_distance: int) -> "ProbePlan":
        """Fit a plan with partitions roughly wide enough to give each fingerprint a unique key."""
        n_rows = fingerprints.count()
        n_partitions = min(max_distance + 1, round(N_BITS / math.log2(n_rows + 2)))
        cooccurrence = _sum_over_batches(
            fingerprints, lambda rows: rows.T.astype(float) @ rows
        )
        partitions = group_correlated_bits(cooccurrence, n_rows, n_partitions)
        sections = [
            section for bits in partitions for section in _split_into_sections(bits)
        ]

        def build_histograms(rows: np.ndarray) -> np.ndarray:
            packed = (_pack_section_bits(rows, section) for section in sections)
            return np.array(
                [np.bincount(keys, minlength=2**_HISTOGRAM_BITS) for keys in packed]
            )

        return cls(
            n_rows,
            max_distance,
            partitions,
            _sum_over_batches(fingerprints, build_histograms),
        )

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate probes plus candidates per threshold, assuming sections are independent."""
        bit_matrix = unpack_bits(fingerprints)
        radii = range(self.max_distance + 1)
        section_freqs = iter(self.histograms / self.n_rows)
        costs = np.zeros((len(self.partitions), len(fingerprints), len(radii) + 1))
        for partition, bits in enumerate(self.partitions):
            distance_counts = np.zeros((len(fingerprints), len(radii)))
            distance_counts[:, 0] = self.n_rows
            for section in _split_into_sections(bits):
                freqs = next(section_freqs)
                values = _pack_section_bits(bit_matrix, section)
                prev_counts = distance_counts
                distance_counts = np.zeros_like(distance_counts)
                for mask in _build_flip_masks(
                    list(range(len(section))), self.max_distance
                ).tolist():
                    distance = mask.bit_count()
                    freq = freqs[values ^ mask, None]
                    distance_counts[:, distance:] += (
                        prev_counts[:, : len(radii) - distance] * freq
                    )
            n_probes = [math.comb(len(bits), radius) for radius in radii]
            costs[partition, :, 1:] = np.cumsum(distance_counts + n_probes, axis=1)
        return costs

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entry and probe entries for every bit partition."""
        for batch in batches:
            values = batch[0].to_numpy()
            thresholds = allocate_thresholds(self.costs(values))
            for partition, bits in enumerate(self.partitions):
                keys = values & np.bitwise_or.reduce(_build_flip_masks(bits, 1))
                yield _build_entry_batch(partition, keys, values, is_probe=False)
                for units, rows in groups(thresholds[partition] + 1):
                    masks = _build_flip_masks(bits, units - 1)
                    probe_keys = (keys[rows, None] ^ masks).ravel()
                    queries = np.repeat(values[rows], len(masks))
                    yield _build_entry_batch(
                        partition, probe_keys, queries, is_probe=True
                    )


def _build_entry_batch(
    partition: int, keys: np.ndarray, fingerprints: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "partition": np.full(len(keys), partition, np.int32),
            "key": keys,
            "fingerprint": fingerprints,
            "is_probe": np.full(len(keys), is_probe),
        }
    )


def _split_oversized_buckets(
    entries: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Replace oversized buckets with smaller ones that yield the same edges.

    Two fingerprints within ``max_distance`` are both within half that distance of some midpoint.
    Few values lie that close to one point, so midpoint buckets stay bounded regardless of skew.
    """
    bucket_cols = ["partition", "key"]
    sizes = entries.filter(~F.col("is_probe")).groupBy(*bucket_cols).count()
    # Materialise so that Spark has size statistics and can split the joins below if they shuffle.
    oversized = stage(sizes.filter(F.col("count") > max_bucket_size), "crowded-buckets")
    masks = _build_flip_masks(list(range(N_BITS)), math.ceil(max_distance / 2))

    def expand_midpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_chunks = math.ceil(len(batch) * len(masks) / _CANDIDATES_PER_STEP)
            for chunk in np.array_split(batch[0].to_numpy(), n_chunks):
                keys = (chunk[:, None] ^ masks).ravel()
                fingerprints = np.repeat(chunk, len(masks))
                yield _build_entry_batch(-1, keys, fingerprints, is_probe=False)
                yield _build_entry_batch(-1, keys, fingerprints, is_probe=True)

    to_rebucket = (
        entries.join(oversized, bucket_cols, "left_semi")
        .select("fingerprint")
        .distinct()
    )
    unchanged = entries.join(oversized, bucket_cols, "left_anti")
    return unchanged.unionByName(
        to_rebucket.mapInArrow(expand_midpoints, _ENTRIES_SCHEMA)
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the node pairs. ``roots`` maps each node to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _build_star_edges(values: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root value to the smallest value in its component."""
    is_non_root = roots != np.arange(len(values))
    return pa.record_batch(
        {"first": values[is_non_root], "second": values[roots[is_non_root]]}
    )


def _merge_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge star graphs from different tasks that share a fingerprint."""
    if batch_list := list(batches):
        endpoints = np.concatenate(pa.Table.from_batches(batch_list).columns)
        values, nodes = np.unique(endpoints, return_inverse=True)
        yield _build_star_edges(
            values, _union_sets(np.arange(len(values)), *nodes.reshape(2, -1))
        )


def _verify_candidates(entries: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Compare each probe with its bucket's entries and return a spanning forest of the matches."""
    buckets = entries["bucket"].to_numpy()
    is_probe = entries["is_probe"].to_numpy()
    values, nodes = np.unique(entries["fingerprint"].to_numpy(), return_inverse=True)
    order = np.argsort(buckets[~is_probe])
    index = buckets[~is_probe][order]
    members = nodes[~is_probe][order]
    queries = nodes[is_probe]
    starts = np.searchsorted(index, buckets[is_probe])
    sizes = np.searchsorted(index, buckets[is_probe], side="right") - starts
    roots = np.arange(len(values))
    for _, rows in groups(np.cumsum(sizes) // _CANDIDATES_PER_STEP):
        left = np.repeat(queries[rows], sizes[rows])
        right = members[concat_ranges(starts[rows], sizes[rows])]
        is_match = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
            <= max_distance
        )
        roots = _union_sets(roots, left[is_match], right[is_match])
    return _build_star_edges(values, roots)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (``first``, ``second``) spanning the similarity graph's connected components.

    Two fingerprints are adjacent in that graph if they are within ``max_distance``.
    ``fingerprints`` must be a materialised table with one bigint column of distinct values.
    """
    plan = ProbePlan.fit(fingerprints, max_distance)
    entries = stage(fingerprints.mapInArrow(plan.entries, _ENTRIES_SCHEMA), "probes")
    bucket = F.xxhash64("partition", "key").alias("bucket")
    bucketed = _split_oversized_buckets(entries, max_distance, max_bucket_size)
    bucketed = stage(bucketed.select(bucket, "fingerprint", "is_probe"), "buckets")
    n_cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, math.ceil(bucketed.count() / _ENTRIES_PER_TASK))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            yield _verify_candidates(pa.Table.from_batches(batch_list), max_distance)

    edges = stage(
        bucketed.repartition(n_tasks, "bucket").mapInArrow(verify, _EDGES_SCHEMA),
        "links",
    )
    # A fingerprint appears as `first` in at most one edge per entry, so this key is not skewed.
    n_tasks = max(1, math.ceil(edges.count() / _ENTRIES_PER_TASK))
    return edges.repartition(n_tasks, "first").mapInArrow(
        _merge_star_edges, _EDGES_SCHEMA
    )
