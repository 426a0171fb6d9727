"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roundcast.llm.documents import row_key, make_temp_column_name, with_text_results
from roundcast.llm.pigeonhole import MAX_BUCKET_SIZE, unpack_bits, find_spanning_edges
from roundcast.operators.components import connected_components
from roundcast.operators.lookup import measure_and_join_lookup
from roundcast.sources.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text (bitwise majority of its shingle hashes) as a signed 64-bit int.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    majority_bits = unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int(np.packbits(majority_bits, bitorder="little").view(np.int64)[0])


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``keeper`` (the minimum key in its group)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and a distance cannot be negative")
    hashed = with_text_results(
        docs.select(row_key().alias("key"), "text"),
        lambda texts: [(compute_fingerprint(text, shingle_words),) for text in texts],
        "fingerprint bigint",
    )
    fingerprints = stage(hashed.drop("text"), "fingerprints")

    # Deduplicate fingerprints so that the similarity search processes each one only once.
    rank = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(rank).alias("rank"), F.count("*").alias("n")
    )
    distinct = stage(distinct, "distinct-fingerprints")
    edges = find_spanning_edges(
        distinct.select("fingerprint"), max_distance, max_bucket_size
    )
    components = connected_components(edges, "first", "second").toDF(
        "fingerprint", "component"
    )
    duplicate_groups = (
        distinct.join(components, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("n") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    duplicate_groups = stage(duplicate_groups, "groups")
    canonical_keys = duplicate_groups.groupBy("component").agg(
        F.min("rank")["key"].alias("keeper")
    )
    canonical_keys = measure_and_join_lookup(
        duplicate_groups, canonical_keys, ["component"]
    ).select("fingerprint", "keeper")
    key_mapping = measure_and_join_lookup(fingerprints, canonical_keys, ["fingerprint"])
    return key_mapping.withColumn("keeper", F.coalesce("keeper", "key"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and its group's ``component_id``.

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. ``component_id`` is the minimum id in the group, or null if no row has an id.
    Null and blank texts all have fingerprint zero. ``max_bucket_size`` affects only performance.
    """
    return _with_canonical_keys(
        docs, shingle_words, max_distance, max_bucket_size
    ).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row, with the minimum id, per `find_near_duplicate_groups` group."""
    key_col = make_temp_column_name()
    key_mapping = _with_canonical_keys(
        docs, shingle_words, max_distance, MAX_BUCKET_SIZE
    )
    canonical_keys = key_mapping.filter(F.col("key") == F.col("keeper")).select(
        F.col("key").alias(key_col)
    )
    distinct_docs = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return distinct_docs.join(canonical_keys.distinct(), key_col, "left_semi").drop(
        key_col
    )
