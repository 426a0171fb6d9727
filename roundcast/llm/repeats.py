"""Removing every long passage that occurs twice in a corpus, with a sparse suffix array.

Sorting all suffixes would move hundreds of times the corpus. Far fewer give the same result:

1. Every window of ``min_bytes`` has an *anchor*, the place in it where the next few bytes hash
   lowest, so equal windows have their anchors at equal places. Consecutive windows with one anchor
   form a *stretch*. A stretch whose anchor bytes occur at no other anchor holds no repeat.
2. The suffixes at the other anchors are sorted. Equal stretches become neighbours, and the lengths
   that a suffix shares with any others are the places where a repeat through its anchor can end.
3. The text is read backwards from those places and sorted again. What neighbours share now is the
   whole length of a repeat.

Hashes only choose what to sort. Every removed byte has been compared with its twin.

Windows of a number of words are found by the same steps, with anchors at the starts of words.
"""

from base64 import b64encode
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundcast.llm.arrays import factorize
from roundcast.llm.documents import (
    Span,
    ddl_to_arrow_schema,
    remove_spans,
    merge_spans,
    row_key,
    make_temp_column_name,
    text_bytes,
    iter_text_slices,
    with_fields,
)
from roundcast.llm.suffix_sort import (
    SUFFIXES_PER_BUCKET,
    Strings,
    map_suffix_buckets,
    multikey_quicksort,
)
from roundcast.operators.lookup import measure_and_join_lookup
from roundcast.sources.scratch import stage
from roundcast.sources.shipping import ship_package

MIN_BYTES = 400
MIN_WORDS = 50

_MAX_ANCHOR_BYTES = 32
_MAX_WORD_BYTES = 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_BITS = 18
_SEGMENTS_PER_BATCH = 10_000
_WORD_SLICE_BYTES = 64 * 1024
_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)

_KEY_FIELD = "key struct<doc_id: bigint, content: bigint>"
_ANCHORS_SCHEMA = (
    f"{_KEY_FIELD}, start int, anchor int, end int, meeting bigint, is_shared boolean"
)
_SEGMENTS_SCHEMA = (
    f"{_KEY_FIELD}, start int, before binary, suffix binary, repeated_to int"
)
_COMPARED_SCHEMA = (
    f"{_KEY_FIELD}, serial bigint, start int, repeated_to int, n_before int, mirrored binary, "
    "anchor_bytes binary, least_depth int, depths array<int>, edge_depths array<int>"
)
_SPANS_SCHEMA = f"{_KEY_FIELD}, start int, end int"
_RUNS_TYPE = "array<struct<start: int, end: int>>"
_REMAINDER_SCHEMA = f"repeats {_RUNS_TYPE}, kept_bytes binary"


def _anchor_width(min_bytes: int) -> int:
    """How many bytes an anchor's hash covers: a power of two that fits in half a window."""
    return min(_MAX_ANCHOR_BYTES, 1 << max(0, min_bytes.bit_length() - 2))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _split_into_segments(text: bytes, min_bytes: int) -> Iterator[np.ndarray]:
    """Columns of start, anchor, end and anchor hash. Each window lies in exactly one stretch."""
    width = _anchor_width(min_bytes)
    n_places = 1 << _POSITION_BITS
    for offset in range(0, len(text) - min_bytes + 1, n_places):
        part = np.frombuffer(text, np.uint8)[offset : offset + n_places + min_bytes - 1]
        hashes = part * np.uint64(_HASH_MULTIPLIER)
        for half in (1 << level for level in range(width.bit_length() - 1)):
            hashes = (
                hashes[:-half] * np.uint64(pow(_HASH_MULTIPLIER, half, 2**64))
                + hashes[half:]
            )
        place_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        ranked = hashes & ~place_mask | np.arange(len(hashes), dtype=np.uint64)
        lowest = _sliding_minimum(ranked, min_bytes - width + 1)
        lasts = np.append(np.flatnonzero(lowest[1:] != lowest[:-1]), len(lowest) - 1)
        anchors = (lowest[lasts] & place_mask).astype(np.int64)
        places = offset + np.array(
            [np.append(0, lasts[:-1] + 1), anchors, lasts + min_bytes]
        )
        yield np.vstack([places, hashes[anchors].view(np.int64)])


class _ByteWindows:
    """Strings of ``size`` bytes, compared as they stand."""

    def __init__(self, size: int) -> None:
        self.size = self.min_bytes = size
        self.anchor_bytes = _anchor_width(size)

    def comparable(self, text: bytes) -> bytes:
        return text

    def stretches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row numbers, and the stretches that lie in those rows."""
        for row, text in enumerate(texts):
            for part in _split_into_segments(text.as_py(), self.size):
                yield np.full(part.shape[1], row), part

    def first_end(self, stretch: bytes) -> int:
        return self.size


def _word_digest(word: bytes) -> bytes:
    """Stands in for a long word. The tab keeps it apart from every real one."""
    return b"\t" + b64encode(blake2b(word, digest_size=12).digest())


def _find_space_offsets(text: bytes) -> np.ndarray:
    return np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))


def _hash_words(text: bytes, spaces: np.ndarray) -> bytes:
    """One hash byte for each word between two spaces. Letters count in pairs, so order matters."""
    letters = np.frombuffer(text, np.uint8)
    pairs = (letters[:-1] * 167 ^ letters[1:]) * (letters[1:] * 2 + 1)
    return np.diff(
        np.cumsum(pairs, dtype=np.uint8)[spaces[1:] - 1], prepend=np.uint8(0)
    ).tobytes()


class _WordWindows:
    """Runs of ``size`` whole words, whatever white space lies between them."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.min_bytes = 2 * size + 1
        self.anchor_bytes = 2 * _anchor_width(size) + 1

    def comparable(self, text: bytes) -> bytes:
        """Each word between single spaces. Digests of long ones bound the width of a sorted row."""
        text = b" %b " % text.translate(_TO_SPACES)
        letters = np.frombuffer(text, np.uint8)
        in_word = letters != ord(" ")
        text = b" " + letters[1:][in_word[1:] | in_word[:-1]].tobytes()
        spaces = _find_space_offsets(text)
        parts = []
        done = 0
        for word in np.flatnonzero(spaces[1:] - spaces[:-1] > _MAX_WORD_BYTES + 1):
            start, end = spaces[word] + 1, spaces[word + 1]
            parts += text[done:start], _word_digest(text[start:end])
            done = end
        return b"".join([*parts, text[done:]])

    def stretches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row numbers, and stretches of those rows' comparable texts, from space to space.

        Several texts are hashed as one, and each stretch is cut back to the text of its anchor.
        """
        first_row = 0
        for group in iter_text_slices(texts, _WORD_SLICE_BYTES):
            parts = [b" ", *(self.comparable(text)[1:] for text in group)]
            joined = b"".join(parts)
            offsets = np.cumsum(list(map(len, parts))) - 1
            spaces = _find_space_offsets(joined)
            edges = np.searchsorted(spaces, offsets)
            codes = _hash_words(joined, spaces)
            for starts, anchors, ends, hashes in _split_into_segments(codes, self.size):
                rows = np.searchsorted(edges, anchors, "right") - 1
                starts = np.maximum(starts, edges[rows])
                ends = np.minimum(ends, edges[rows + 1])
                places = np.array([spaces[starts], spaces[anchors], spaces[ends] + 1])
                fits = ends - starts >= self.size
                yield first_row + rows[fits], np.vstack(
                    [places - offsets[rows], hashes]
                )[:, fits]
            first_row += len(group)

    def first_end(self, stretch: bytes) -> int:
        """Where the first window of a stretch ends."""
        return len(stretch) - len(stretch.split(b" ", self.size + 1)[-1])

    def runs(self, text: bytes, spans: list[Span]) -> list[Span]:
        """The maximal runs of whole words in spans of the comparable text, as word positions."""
        places = np.searchsorted(
            _find_space_offsets(self.comparable(text)), spans
        ).tolist()
        return merge_spans(
            (start, end - 1) for start, end in places if end - start > self.size
        )


_Windows = _ByteWindows | _WordWindows


def _find_shared_anchors(texts: DataFrame, windows: _Windows) -> DataFrame:
    """Per document, the ``places`` of the stretches whose anchor bytes are not unique."""
    schema = ddl_to_arrow_schema(_ANCHORS_SCHEMA)

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (rows, part)
                for rows, part in windows.stretches(batch["text"])
                if len(rows)
            ]
            if not found:
                continue
            rows = np.concatenate([rows for rows, _ in found])
            *places, hashes = np.hstack([part for _, part in found])
            # Equal anchors in a batch know of each other. Only one of them goes to meet those
            # of other batches, and the rest are scattered, so no passage makes a hot key.
            delegates, kind = factorize(hashes)
            meeting = hashes + (np.arange(len(hashes)) - delegates[kind])
            columns = [
                batch["key"].take(rows),
                *places,
                meeting,
                np.bincount(kind)[kind] > 1,
            ]
            yield pa.record_batch(columns, names=schema.names).cast(schema)

    has_company = F.count("*").over(Window.partitionBy("meeting")) > 1
    return (
        texts.mapInArrow(list_anchors, _ANCHORS_SCHEMA)
        .withColumn("is_shared", F.col("is_shared") | has_company)
        .filter("is_shared")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.array("start", "anchor", "end"))).alias(
                "places"
            )
        )
    )


def _build_candidate_suffixes(texts: DataFrame, windows: _Windows) -> DataFrame:
    """Each stretch that may hold a repeat, as the bytes ``before`` its anchor and the ``suffix``.

    Periodic text gives the same stretch many times in a row. The first stands for all of them,
    and ``repeated_to`` says where they end.
    """
    schema = ddl_to_arrow_schema(_SEGMENTS_SCHEMA)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    def cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for document in zip(
                batch["key"], batch["text"], batch["places"], strict=True
            ):
                key, text, places = (value.as_py() for value in document)
                text = windows.comparable(text)
                previous, reach = None, 0
                for start, anchor, end in places:
                    stretch = text[start:anchor], text[anchor:end]
                    if stretch == previous and start <= reach:
                        rows[-1] = (*rows[-1][:-1], end)
                    else:
                        if len(rows) >= _SEGMENTS_PER_BATCH:
                            yield as_batch(rows)
                            rows = []
                        rows.append((key, start, *stretch, None))
                    previous, reach = stretch, end
        yield as_batch(rows)

    marked = texts.join(
        _find_shared_anchors(texts, windows).hint("shuffle_hash"), "key"
    )
    stretches = marked.mapInArrow(cut_stretches, _SEGMENTS_SCHEMA)
    return stage(
        stretches.withColumn("serial", F.monotonically_increasing_id()), "suffixes"
    )


def _common_prefix_bitsets(common: np.ndarray) -> list[int]:
    """For each sorted suffix, the lengths that it shares with earlier ones, as a set of bits."""
    lengths = [0]
    for length in common.tolist():
        lengths.append(lengths[-1] & ((1 << length) - 1) | 1 << length)
    return lengths


def _set_bit_positions(bits: int, least: int) -> list[int]:
    places = []
    while bits >> least:
        places.append(bits.bit_length() - 1)
        bits ^= 1 << places[-1]
    return places


def _compare_forwards(bucket: pa.Table, windows: _Windows) -> pa.Table:
    """Sort a bucket of stretches, mark the equal ones and find where other repeats can end.

    ``depths`` are the lengths that a suffix shares with others in the bucket, and ``edge_depths``
    those it shares with the bucket's two splitters. One of several equal stretches is enough to
    compare with others, so only that one is ``mirrored``. No window ends before ``least_depth``.
    """
    tails = bucket["suffix"].to_pylist()
    heads = bucket["before"].to_pylist()
    firsts: dict[tuple[bytes, bytes], int] = {}
    first_equal = np.empty(len(bucket), np.int64)
    for row in np.argsort(bucket["serial"].to_numpy()).tolist():
        first_equal[row] = firsts.setdefault((heads[row], tails[row]), row)
    is_repeated = np.bincount(first_equal)[first_equal] > 1

    suffixes = Strings.of([tail for _, tail in firsts])
    order = multikey_quicksort(suffixes.digits())
    distinct = np.fromiter(firsts.values(), np.int64)[order]
    common = suffixes.common_prefixes(order)
    to_first = np.minimum.accumulate(np.append(suffixes.lengths[order[0]], common))
    to_last = np.minimum.accumulate(
        np.append(suffixes.lengths[order[-1]], common[::-1])
    )[::-1]
    earlier = _common_prefix_bitsets(common)
    later = _common_prefix_bitsets(common[::-1])[::-1]
    mirrored, least_depths, depths, edge_depths = (
        [None] * len(bucket) for _ in range(4)
    )
    for place, row in enumerate(distinct.tolist()):
        stretch = heads[row] + tails[row]
        least = least_depths[row] = windows.first_end(stretch) - len(heads[row])
        depths[row] = _set_bit_positions(earlier[place] | later[place], least)
        edge_depths[row] = [int(to_first[place]), int(to_last[place])]
        if depths[row] or max(edge_depths[row]) >= least:
            mirrored[row] = stretch[::-1]

    n_before, n_after = (
        pc.binary_length(bucket[name]).to_numpy() for name in ("before", "suffix")
    )
    ends = bucket["start"].to_numpy() + n_before + n_after
    repeated_to = pa.array(ends, pa.int32(), mask=~is_repeated)
    columns = {
        **{name: bucket[name] for name in ("key", "serial", "start")},
        "repeated_to": pc.coalesce(bucket["repeated_to"], repeated_to),
        "n_before": n_before,
        "mirrored": pa.array(mirrored, pa.binary()),
        "anchor_bytes": pc.binary_slice(bucket["suffix"], 0, windows.anchor_bytes),
        "least_depth": pa.array(least_depths, pa.int32()),
        "depths": pa.array(depths, pa.list_(pa.int32())),
        "edge_depths": pa.array(edge_depths, pa.list_(pa.int32())),
    }
    return pa.table(columns).filter(pc.invert(bucket["is_lent"]))


def _build_reversed_suffixes(compared: DataFrame, windows: _Windows) -> DataFrame:
    """The text read backwards from each place where a repeat can ``end``.

    What two suffixes in different buckets share, some suffix with their anchor bytes shares with a
    splitter. So only anchors that a splitter begins with have depths that cross a boundary.
    """
    crossing = (
        compared.select("anchor_bytes", F.explode("edge_depths").alias("depth"))
        .filter(F.col("depth") >= windows.anchor_bytes)
        .groupBy("anchor_bytes")
        .agg(F.collect_set("depth").alias("crossing"))
    )
    in_reach = F.filter("crossing", lambda depth: depth <= F.array_max("edge_depths"))
    depths = F.coalesce(F.array_union("depths", in_reach), "depths")
    length = F.col("n_before") + F.col("depth")
    return (
        measure_and_join_lookup(
            compared.filter(F.col("mirrored").isNotNull()), crossing, ["anchor_bytes"]
        )
        .withColumn("depth", F.explode(depths))
        .filter(F.col("depth") >= F.col("least_depth"))
        .select(
            "key",
            "serial",
            (F.col("start") + length).alias("end"),
            F.substring("mirrored", -length, length).alias("suffix"),
        )
    )


def _compare_backwards(bucket: pa.Table, min_bytes: int) -> pa.Table:
    """The spans that a mirrored suffix shares with one of its two neighbours, if long enough."""
    suffixes = Strings.of(bucket["suffix"].to_pylist())
    order = multikey_quicksort(suffixes.digits())
    common = suffixes.common_prefixes(order)
    longest = np.maximum(np.append(0, common), np.append(common, 0))
    rows = order[longest >= min_bytes]
    longest = longest[longest >= min_bytes]
    ends = bucket["end"].to_numpy()[rows]
    return pa.table(
        {"key": bucket["key"].take(rows), "start": ends - longest, "end": ends}
    )


def _find_repeated_spans(
    docs: DataFrame, windows: _Windows, bucket_size: int
) -> DataFrame:
    """Overlapping byte spans, by row key, that together cover exactly the repeated windows."""
    texts = docs.select(row_key().alias("key"), text_bytes().alias("text"))
    forwards = partial(_compare_forwards, windows=windows)
    backwards = partial(_compare_backwards, min_bytes=windows.min_bytes)
    candidates = _build_candidate_suffixes(texts, windows)
    compared = stage(
        map_suffix_buckets(candidates, forwards, _COMPARED_SCHEMA, bucket_size),
        "compared",
    )
    whole = compared.select("key", "start", F.col("repeated_to").alias("end")).dropna(
        subset="end"
    )
    mirrored = _build_reversed_suffixes(compared, windows)
    return whole.unionByName(
        map_suffix_buckets(mirrored, backwards, _SPANS_SCHEMA, bucket_size)
    )


def _spans_to_word_runs(spans: str, windows: _WordWindows) -> Column:
    """The runs of words in ``text`` that a column of repeated spans stands for."""
    runs_type = ddl_to_arrow_schema(f"runs {_RUNS_TYPE}").field("runs").type

    @F.arrow_udf(_RUNS_TYPE)
    def runs(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = (
            (text.as_py(), own.as_py())
            for text, own in zip(texts, span_lists, strict=True)
        )
        return pa.array(
            [windows.runs(text, own) if own else [] for text, own in rows], runs_type
        )

    return runs.asNondeterministic()(
        F.when(F.col(spans).isNotNull(), text_bytes()), spans
    )


def _expand_to_utf8_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Widen a span so that neither end lies inside a UTF-8 character."""
    while start > 0 and text[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def _meets_min_length(passage: bytes, min_bytes: int, min_words: int) -> bool:
    return len(passage) >= min_bytes or len(passage.split()) >= min_words


def with_repeats_removed(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    bucket_size: int = SUFFIXES_PER_BUCKET,
    min_words: int | None = None,
    report_words: int | None = None,
) -> DataFrame:
    """Add ``repeats``, the maximal repeated byte spans, and ``kept_bytes``, the text without them.

    A byte is repeated if a string of ``min_bytes`` that covers it also starts anywhere else, in
    the same document or another. All occurrences go. With ``whole_characters``, a character that
    is repeated in part goes too, so that what is kept is valid UTF-8.

    With ``min_words``, a repeated passage of that many words goes too, however short they are.
    Repeats are then sought down to the least length of such a passage, and a run of repeated bytes
    goes if it has ``min_bytes`` bytes or ``min_words`` words.

    With ``report_words``, ``word_repeats`` is added: the maximal runs of words that are covered by
    a sequence of that many words which also starts anywhere else. Words lie between ASCII white
    space and are numbered from 0; those of over 16 bytes are compared by a 96-bit digest. This
    takes a second search and does not change what is cut.

    Every input row gives one row. Null, empty and short texts lose nothing. Ids may be null or
    repeated; a row that is there twice is a copy like any other.
    """
    if min_bytes < 1:
        raise ValueError(f"a repeat must be at least one byte long, not {min_bytes}")
    for n_words in (min_words, report_words):
        if n_words is not None and n_words < 1:
            raise ValueError(f"a repeat must be at least one word long, not {n_words}")
    window = min_bytes if min_words is None else min(min_bytes, 2 * min_words - 1)
    ship_package(docs.sparkSession)
    remainder_type = pa.struct(ddl_to_arrow_schema(_REMAINDER_SCHEMA))

    @F.arrow_udf(_REMAINDER_SCHEMA)
    def remainder(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = []
        for scalar, span_list in zip(texts, span_lists, strict=True):
            text, spans = scalar.as_py(), merge_spans(span_list.as_py() or [])
            if window < min_bytes:
                spans = [
                    own
                    for own in spans
                    if _meets_min_length(text[slice(*own)], min_bytes, min_words)
                ]
            if whole_characters:
                spans = merge_spans(
                    _expand_to_utf8_boundaries(text, *span) for span in spans
                )
            rows.append((spans, remove_spans(text, spans) if spans else None))
        return pa.array(rows, remainder_type)

    key = make_temp_column_name()
    spans = make_temp_column_name()
    word_spans = make_temp_column_name()

    def found(windows: _Windows, name: str) -> DataFrame:
        return (
            _find_repeated_spans(docs, windows, bucket_size)
            .groupBy(F.col("key").alias(key))
            .agg(F.collect_set(F.array("start", "end")).alias(name))
            .hint("shuffle_hash")
        )

    marked = docs.withColumn(key, row_key()).join(
        found(_ByteWindows(window), spans), key, "left"
    )
    if report_words is not None:
        words = _WordWindows(report_words)
        marked = marked.join(found(words, word_spans), key, "left")
        marked = marked.withColumn(
            "word_repeats", _spans_to_word_runs(word_spans, words)
        ).drop(word_spans)
    # Only the texts that lose something make the trip to Python.
    to_cut = F.when(F.col(spans).isNotNull(), text_bytes())
    cut = with_fields(marked, remainder.asNondeterministic()(to_cut, spans)).drop(
        key, spans
    )
    return cut.withColumn("kept_bytes", F.coalesce("kept_bytes", text_bytes()))
