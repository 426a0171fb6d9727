"""Distributed suffix sort: range-partition on sampled splitters, then run multikey quicksort."""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundcast.llm.arrays import compute_start_offsets
from roundcast.llm.documents import ddl_to_arrow_schema

SUFFIXES_PER_BUCKET = 50_000
# Caps the number of broadcast splitters. Beyond this limit, more suffixes mean larger buckets.
MAX_BUCKETS = 200_000
_SAMPLES_PER_BUCKET = 32


@dataclass(frozen=True)
class Strings:
    """Byte strings stored as matrix rows, zero-padded to a multiple of eight bytes."""

    matrix: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[bytes]) -> "Strings":
        """Build the padded matrix from a non-empty sequence of strings."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        width = 8 * (lengths.max() // 8 + 1)
        return cls(
            np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width), lengths
        )

    def digits(self) -> np.ndarray:
        """Return order-preserving sort keys: big-endian uint64 digits followed by the length."""
        return np.column_stack(
            [self.matrix.view(">u8"), self.lengths.astype(np.uint64)]
        )

    def common_prefixes(self, order: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) byte lengths of adjacent strings in ``order``."""
        matrix = self.matrix[order]
        lengths = self.lengths[order]
        mismatches = matrix[1:] != matrix[:-1]
        mismatches[:, -1] = True
        return np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )


def multikey_quicksort(digits: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows, using Bentley-Sedgewick three-way radix quicksort.

    Rows are partitioned into those less than, equal to and greater than a pivot digit, and only the
    equal partition advances to the next digit. Each step is vectorised over all unsorted partitions.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(digits))
    unsorted = order.copy()
    sizes = np.array([len(digits)])
    depths = np.array([0])
    while len(unsorted):
        row_indices = order[unsorted]
        digit = digits[row_indices, np.repeat(depths, sizes)]
        pivot = np.repeat(
            digit[compute_start_offsets(sizes) + rng.integers(sizes)], sizes
        )
        partition = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (digit >= pivot)
            + (digit > pivot)
        )
        order[unsorted] = row_indices[np.argsort(partition, kind="stable")]
        sizes = np.bincount(partition, minlength=3 * len(sizes))
        depths = (depths[:, None] + [0, 1, 0]).ravel()
        needs_sorting = (sizes > 1) & (depths < digits.shape[1])
        unsorted = unsorted[np.repeat(needs_sorting, sizes)]
        sizes = sizes[needs_sorting]
        depths = depths[needs_sorting]
    return order


def _sample_splitters(suffixes: DataFrame, bucket_size: int) -> pa.Table:
    """Select evenly spaced splitters from a sorted sample, collecting only those to the driver."""
    n_suffixes = suffixes.count()
    n_partitions = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(max(n_partitions, math.ceil(n_suffixes / bucket_size)), MAX_BUCKETS)
    stride = max(1, min(_SAMPLES_PER_BUCKET, n_suffixes // n_buckets))
    return (
        suffixes.sample(min(1.0, stride * n_buckets / max(1, n_suffixes)), seed=0)
        .orderBy("suffix", "serial")
        .filter(F.monotonically_increasing_id() % stride == 0)
        .toArrow()
    )


def map_suffix_buckets(
    suffixes: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    ddl: str,
    bucket_size: int,
) -> DataFrame:
    """Range-partition materialised rows by ``suffix`` and apply ``func`` to each bucket.

    ``serial`` is a tiebreaker and must be unique among equal suffixes. It lets duplicates span
    buckets, which prevents skew. Each splitter is the lower bound of one bucket and is replicated
    to the previous one with ``is_lent`` set to true, so any two rows that are adjacent in the
    global sort order share a bucket.
    """
    spark = suffixes.sparkSession
    splitters = _sample_splitters(suffixes, bucket_size)
    broadcast_bounds = spark.sparkContext.broadcast(
        list(
            zip(
                splitters["suffix"].to_pylist(),
                splitters["serial"].to_pylist(),
                strict=True,
            )
        )
    )
    schema = ddl_to_arrow_schema(ddl)

    @F.arrow_udf("int")
    def assign_bucket(suffix: pa.Array, serial: pa.Array) -> pa.Array:
        keys = zip(suffix.to_pylist(), serial.to_pylist(), strict=True)
        bounds = broadcast_bounds.value
        return pa.array([bisect_right(bounds, key) for key in keys], pa.int32())

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if bucket := list(batches):
            yield from func(pa.Table.from_batches(bucket)).cast(schema).to_batches()

    bucketed = suffixes.withColumns(
        {"bucket": assign_bucket("suffix", "serial"), "is_lent": F.lit(False)}
    )
    boundary_rows = splitters.append_column(
        "bucket", pa.array(range(len(splitters)), pa.int32())
    )
    replicated = spark.createDataFrame(boundary_rows).withColumn("is_lent", F.lit(True))
    partitioned = bucketed.unionByName(replicated).repartitionById(
        len(splitters) + 1, "bucket"
    )
    return partitioned.mapInArrow(process_bucket, ddl)
