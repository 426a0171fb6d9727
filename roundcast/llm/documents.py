"""Shared helpers for document operators: row keys, derived columns and text spans.

A documents DataFrame has an integer ``doc_id``, a ``text`` and any other columns. Null text is
treated as empty. An operator's output columns overwrite input columns of the same name; its
temporary columns never collide with input columns.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from roundcast.sources.shipping import ship_package

# Approximate bytes of text processed in Python at a time, regardless of Spark's batch size.
SLICE_BYTES = 1024 * 1024

Span = tuple[int, int]


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def row_key(*columns: str) -> Column:
    """Build a key of ``doc_id`` and content hash to distinguish rows with null or duplicate ids."""
    content_hash = F.xxhash64(text_bytes(), *(F.xxhash64(name) for name in columns))
    # Match the key's persisted type so that joining on it needs no cast or extra shuffle.
    return F.struct("doc_id", content_hash).cast(
        "struct<doc_id: bigint, content: bigint>"
    )


def make_temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield consecutive texts in lists of about ``slice_bytes``, without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // slice_bytes
    _, starts, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
    for start, size in zip(starts, sizes, strict=True):
        yield texts.slice(start, size).to_pylist()


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_col = make_temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_text_results(
    docs: DataFrame,
    batch_fn: Callable[[list[bytes]], Sequence[tuple]],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``ddl`` without a shuffle. ``batch_fn`` must return one tuple per text."""
    ship_package(docs.sparkSession)
    result_schema = StructType.fromDDL(ddl)
    result_type = to_arrow_type(result_schema)

    @F.arrow_udf(result_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch, slice_bytes):
                yield pa.array(batch_fn(texts), result_type)

    # Mark the UDF nondeterministic so that Spark doesn't re-evaluate it for filters on its result.
    return with_fields(docs, process_batches.asNondeterministic()(text_bytes()))


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def remove_spans(text: bytes, spans: Sequence[Span]) -> bytes:
    """Remove ``spans`` from ``text``. The spans must be sorted and disjoint."""
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
