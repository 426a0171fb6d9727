"""Broadcast and salted joins between a large, skewed table and a lookup table of unknown size."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from roundcast.sources.scratch import checkpoint

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 2_000_000
# Only the most frequent keys are salted. No other key can hold more than 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000
# Key frequencies in a stream are not known in advance, so every key gets this many salts.
STREAM_SALTS = 16

# Temporary columns. The UUID avoids collisions with the caller's column names.
_JOIN_KEY = f"_key_{uuid.uuid4().hex}"
_KEY_HASH, _SALT, _SALTS = (f"{_JOIN_KEY}_{name}" for name in ("hash", "salt", "salts"))


def _value_bytes(value: Column, kind: DataType) -> Column:
    """Return an upper bound on a value's size in bytes in Spark's row format."""
    if isinstance(kind, StringType | BinaryType):
        return 16 + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in kind),
            F.lit(16),
        )
    if isinstance(kind, ArrayType):
        item_sizes = F.transform(
            value, lambda item: _value_bytes(item, kind.elementType) + 1
        )
        return 24 + F.coalesce(
            F.aggregate(item_sizes, F.lit(0), lambda acc, x: acc + x), F.lit(0)
        )
    if isinstance(kind, MapType):
        key_bytes = _value_bytes(F.map_keys(value), ArrayType(kind.keyType))
        return key_bytes + _value_bytes(F.map_values(value), ArrayType(kind.valueType))
    return F.lit(8)


def row_bytes(table: DataFrame) -> Column:
    """Estimate a row's in-memory size. Spark's own estimates ignore string and array lengths."""
    return _value_bytes(F.struct("*"), table.schema)


def measure_table_bytes(table: DataFrame) -> int:
    """Estimate a table's in-memory size by summing its row sizes."""
    return table.agg(F.sum(row_bytes(table))).first()[0] or 0


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal like ``groupBy`` does."""
    join_key = F.struct(*keys)
    keyed_right = right.withColumn(_JOIN_KEY, join_key).drop(*keys)
    return (
        left.withColumn(_JOIN_KEY, join_key)
        .join(keyed_right, _JOIN_KEY, how)
        .drop(_JOIN_KEY)
    )


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys with too many rows for one task. Counts are computed lazily and cached."""

    rows: DataFrame
    keys: Sequence[str]

    def _key_hash(self) -> Column:
        return F.xxhash64(*self.keys).alias(_KEY_HASH)

    @cached_property
    def _salts(self) -> DataFrame:
        return checkpoint(
            self.rows.groupBy(self._key_hash())
            .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias(_SALTS))
            .filter(F.col(_SALTS) > 1)
            .orderBy(F.desc(_SALTS))
            .limit(MAX_SALTED_KEYS)
        )

    def with_salts(self, table: DataFrame) -> DataFrame:
        """Add `_SALTS`, the number of salts needed for each row's key."""
        hashed = table.select("*", self._key_hash())
        joined = hashed.join(F.broadcast(self._salts), _KEY_HASH, "left")
        return joined.drop(_KEY_HASH).fillna({_SALTS: 1})


def _join_salted(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on salted keys. Both inputs must hold the per-key salt count in `_SALTS`.

    The salt is a hash of a row's input partition ID and its values. This also distributes duplicate
    rows and, unlike a random salt, is deterministic across task retries.
    """
    hashable_cols = (
        f"`{name.replace('`', '``')}`"
        for name, dtype in rows.dtypes
        if "map<" not in dtype
    )
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), F.col(_SALTS))
    all_salts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(_SALTS) - 1))
    salted = rows.withColumn(_SALT, row_salt).drop(_SALTS)
    replicated = lookup.withColumn(_SALT, all_salts).drop(_SALTS)
    return join_null_safe(
        salted, replicated.hint("merge"), [*keys, _SALT], "left"
    ).drop(_SALT)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_bytes: int,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left join to a lookup table with one row per key, using null-safe equality.

    If ``lookup_bytes`` is small, the lookup table is broadcast to avoid shuffling ``rows``.
    Otherwise a shuffle join is used, with each hot key salted according to its frequency.
    When joining the same rows repeatedly, pass ``hot_keys`` to reuse the key counts.
    """
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return join_null_safe(rows, F.broadcast(lookup), keys, "left")
    if rows.isStreaming:
        fixed_salts = {_SALTS: F.lit(STREAM_SALTS)}
        return _join_salted(
            rows.withColumns(fixed_salts), lookup.withColumns(fixed_salts), keys
        )

    hot_keys = hot_keys or HotKeys(rows, keys)
    return _join_salted(hot_keys.with_salts(rows), hot_keys.with_salts(lookup), keys)


def measure_and_join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Checkpoint the lookup table, measure its size and join it with `join_lookup`."""
    lookup = checkpoint(lookup)
    return join_lookup(rows, lookup, keys, measure_table_bytes(lookup))
