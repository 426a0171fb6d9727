"""Detect and remove benchmark contamination in training documents.

Tasks build suffix automata from the benchmark items in parallel and write them to shared scratch
storage. The documents are scanned once, and each batch is searched with every automaton in turn.
"""

import math
import pickle
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundcast.llm.documents import (
    Span,
    ddl_to_arrow_schema,
    remove_spans,
    merge_spans,
    text_bytes,
    with_fields,
    with_text_results,
)
from roundcast.llm.suffix_automaton import WindowMatcher
from roundcast.sources.scratch import new_scratch_path
from roundcast.sources.shipping import ship_package
from roundcast.sources.task_files import create_file, open_file

WINDOW_WORDS = 13
MAX_HIT_FRACTION = 0.05
# Bytes of benchmark text per automaton. An automaton uses about 100x this much memory.
BYTES_PER_AUTOMATON = 2 * 1024 * 1024

# Bytes of document text to search with one automaton before loading the next.
_BYTES_PER_SEARCH = 32 * 1024 * 1024

# Keeps digits, letters and non-ASCII bytes, lowercases A-Z, and maps all other bytes to spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()

_MATCHES_SCHEMA = (
    "n_words bigint, hits array<array<int>>, item_ids array<string>, longest_match int"
)
_DECONTAMINATED_SCHEMA = (
    "hits array<struct<start: int, end: int>>, n_hit bigint, clean_text binary"
)


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _to_byte_spans(text: bytes, word_spans: list[Span]) -> list[Span]:
    in_word = np.frombuffer(text.translate(_NORMALISATION_TABLE), np.uint8) != 0x20
    bounds = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return [
        (int(bounds[2 * start]), int(bounds[2 * end - 1])) for start, end in word_spans
    ]


def _store_matchers(
    benchmark: DataFrame, window: int, item_coverage: float, bytes_per_automaton: int
) -> list[str]:
    """Build and write one matcher per hash partition of the benchmark, and return their paths."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    n_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 1
    n_partitions = math.ceil(n_bytes / bytes_per_automaton)
    coverage = Fraction(str(item_coverage))
    output_dir = new_scratch_path(benchmark.sparkSession, "automata")
    ship_package(benchmark.sparkSession)

    def build_matcher(partition: pa.Table) -> pa.Table:
        tokenized = (
            (row["item_id"], _tokenize(row["text"])) for row in partition.to_pylist()
        )
        matcher = WindowMatcher(
            [
                (item_id, words, min(window, math.ceil(coverage * len(words))))
                for item_id, words in tokenized
                if words
            ]
        )
        path = f"{output_dir}/{partition['part'][0].as_py()}.pickle"
        with create_file(path) as file:
            file.write(pickle.dumps(matcher))
        return pa.table({"path": [path]})

    keyed_df = items.withColumn(
        "part", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions))
    )
    paths_df = (
        keyed_df.repartition(n_partitions, "part")
        .groupBy("part")
        .applyInArrow(build_matcher, "path string")
    )
    return sorted(row.path for row in paths_df.collect())


def _with_matches(docs: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Add the combined results of all stored matchers. Each task caches one matcher at a time."""
    matcher_cache: dict[str, WindowMatcher] = {}

    def load_matcher(path: str) -> WindowMatcher:
        if path not in matcher_cache:
            matcher_cache.clear()
            with open_file(path) as file:
                matcher_cache[path] = pickle.loads(file.read())
        return matcher_cache[path]

    def add_matches(path: str, text: bytes, acc: tuple) -> tuple:
        _, hits, prev_ids, prev_longest = acc
        words = _tokenize(text)
        spans, item_ids, longest = load_matcher(path).search(words)
        item_ids = sorted(item_ids.union(prev_ids) - {None})
        return (
            len(words),
            merge_spans(hits + spans),
            item_ids,
            max(longest, prev_longest),
        )

    def search_batch(texts: list[bytes]) -> list[tuple]:
        results = [(0 if paths else len(_tokenize(text)), [], [], 0) for text in texts]
        for path in paths:
            results = [
                add_matches(path, *pair) for pair in zip(texts, results, strict=True)
            ]
        return results

    return with_text_results(docs, search_batch, _MATCHES_SCHEMA, _BYTES_PER_SEARCH)


def _decontaminated_struct() -> Column:
    """Return a struct of merged ``hits`` as byte spans, their word count, and the cleaned text."""
    result_type = pa.struct(ddl_to_arrow_schema(_DECONTAMINATED_SCHEMA))

    def remove_hits(text: bytes, word_spans: list[Span]) -> tuple:
        spans = _to_byte_spans(text, word_spans)
        return (
            spans,
            sum(end - start for start, end in word_spans),
            remove_spans(text, spans),
        )

    @F.arrow_udf(_DECONTAMINATED_SCHEMA)
    def decontaminate(texts: pa.Array, hits: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), hits.to_pylist(), strict=True)
        rows = [
            remove_hits(text, merge_spans(spans)) if spans else ([], 0, None)
            for text, spans in pairs
        ]
        return pa.array(rows, result_type)

    return decontaminate.asNondeterministic()(
        F.when(F.size("hits") > 0, text_bytes()), "hits"
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    item_coverage: float = 1.0,
    max_hit_share: float = MAX_HIT_FRACTION,
    bytes_per_automaton: int = BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Flag and remove passages that overlap with ``benchmark`` (columns ``item_id`` and ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
    is a hit if it reaches ``window`` words or ``item_coverage`` of an item. Adds these columns:

    - ``n_words``, ``n_hit``: the total word count, and the number of words inside hits;
    - ``hits``, ``clean_text``: the hits as byte spans, and the text with them removed;
    - ``item_ids``: the distinct ids of the items that were hit, sorted as strings;
    - ``longest_match``: the length in words of the longest match that contains a hit;
    - ``contaminated``: whether hits exist and make up at least ``max_hit_share`` of the words.

    Rows are evaluated independently, regardless of id. A null text has no words and stays null.
    Items with no words never match. Items with a null id produce hits but are omitted from
    ``item_ids``.
    """
    if window < 1 or not 0 < item_coverage <= 1:
        raise ValueError("the window must be positive and the item coverage in (0, 1]")
    paths = _store_matchers(benchmark, window, item_coverage, bytes_per_automaton)
    matches_df = _with_matches(docs, paths)

    threshold = Fraction(str(max_hit_share))
    n_hit = F.col("n_hit")
    meets_threshold = (
        n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator
    )
    return with_fields(matches_df, _decontaminated_struct()).withColumns(
        {
            "clean_text": F.coalesce(F.col("clean_text").cast("string"), "text"),
            "contaminated": (n_hit > 0) & meets_threshold,
        }
    )
