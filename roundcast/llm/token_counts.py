"""Compute document offsets and token counts for unindexed flat files of token ids.

Files are split into fixed-size blocks, so one large file parallelises as well as many small ones.
Each block is scanned independently for the end-of-document id. A prefix scan over one summary row
per block then supplies the start of its first document and the number of preceding documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roundcast.llm.documents import ddl_to_arrow_schema
from roundcast.operators.lookup import measure_and_join_lookup
from roundcast.sources.scratch import checkpoint, stage
from roundcast.sources.shipping import ship_package
from roundcast.sources.task_files import open_file

TOKENS_PER_BLOCK = 4 * 1024 * 1024

_BLOCKS_PER_TASK = 32
_ENDS_PER_BATCH = 100_000
_ENDS_SCHEMA = "file string, block bigint, rank int, start bigint, end bigint, is_terminated boolean"


def _plan_blocks(
    spark: SparkSession,
    input_dir: str,
    glob: str,
    bytes_per_token: int,
    tokens_per_block: int,
) -> DataFrame:
    """Return one row per block, evenly partitioned. Reads file sizes but not file contents."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).load(input_dir)
    )
    sizes = files.selectExpr(
        "path AS file", f"length div {bytes_per_token} AS size"
    ).filter("size > 0")
    block_ids = F.sequence(
        F.lit(0).cast("bigint"), F.expr(f"(size - 1) div {tokens_per_block}")
    )
    blocks = checkpoint(sizes.withColumn("block", F.explode(block_ids)))
    n_partitions = max(
        spark.sparkContext.defaultParallelism, blocks.count() // _BLOCKS_PER_TASK
    )
    return blocks.repartition(n_partitions)


def _find_document_ends(
    blocks: DataFrame, separator: int, dtype: np.dtype, tokens_per_block: int
) -> DataFrame:
    """Find each document's end offset. ``start`` is null for the first document in each block."""
    schema = ddl_to_arrow_schema(_ENDS_SCHEMA)

    def scan_block(
        path: str, n_file_tokens: int, block_id: int
    ) -> Iterator[pa.RecordBatch]:
        block_start = block_id * tokens_per_block
        n_bytes = min(tokens_per_block, n_file_tokens - block_start) * dtype.itemsize
        with open_file(path) as source:
            tokens = np.frombuffer(
                source.read_at(n_bytes, block_start * dtype.itemsize), dtype
            )
        ends = block_start + np.flatnonzero(tokens == separator)
        if block_start + len(tokens) == n_file_tokens and tokens[-1] != separator:
            ends = np.append(ends, n_file_tokens)
        for offset in range(0, len(ends), _ENDS_PER_BATCH):
            ranks = np.arange(offset, min(offset + _ENDS_PER_BATCH, len(ends)))
            starts = pa.array(ends[ranks - 1] + 1, mask=ranks == 0)
            key_columns = [pa.repeat(value, len(ranks)) for value in (path, block_id)]
            columns = [
                *key_columns,
                ranks,
                starts,
                ends[ranks],
                ends[ranks] < n_file_tokens,
            ]
            yield pa.record_batch(columns, names=schema.names).cast(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from scan_block(row["file"], row["size"], row["block"])

    return stage(blocks.mapInArrow(scan_partition, _ENDS_SCHEMA), "document-ends")


def index_token_files(
    spark: SparkSession,
    input_dir: str,
    separator: int,
    dtype: str = "<u2",
    glob: str = "*.bin",
    tokens_per_block: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Return one row per document in a directory of raw token id files of NumPy type ``dtype``.

    The columns are ``file``, ``document`` (zero-based index within the file), ``start`` (token
    offset), ``n_tokens`` (excluding the separator) and ``is_terminated``. Consecutive separators
    delimit an empty document. Tokens after a file's last separator form an unterminated document,
    and a trailing partial token is ignored. Empty files and directories produce no rows.
    """
    token_dtype = np.dtype(dtype)
    if not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max:
        raise ValueError(f"the separator {separator} does not fit the type {dtype}")
    ship_package(spark)
    blocks = _plan_blocks(
        spark, input_dir, glob, token_dtype.itemsize, tokens_per_block
    )
    ends = _find_document_ends(blocks, separator, token_dtype, tokens_per_block)

    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = ends.groupBy("file", "block").agg(
        F.coalesce(F.sum(F.count("*")).over(preceding_blocks), F.lit(0)).alias(
            "n_before"
        ),
        F.coalesce(F.max(F.max("end")).over(preceding_blocks) + 1, F.lit(0)).alias(
            "open_since"
        ),
    )
    start = F.coalesce("start", "open_since")
    return measure_and_join_lookup(ends, block_offsets, ["file", "block"]).select(
        "file",
        (F.col("n_before") + F.col("rank")).alias("document"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        "is_terminated",
    )
