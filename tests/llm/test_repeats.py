"""Tests for repeated passage removal, checked against brute-force sliding window counts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from roundcast.llm import queries
from roundcast.llm.repeats import with_repeats_removed
from roundcast.llm.suffix_sort import Strings, multikey_quicksort
from tests.llm import corpus


def remove_repeats(texts, size):
    """Yield the remaining bytes and the number of removed runs for each text."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [hash(text[i : i + size]) for i in range(len(text) - size + 1)]
        for text in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for text, doc_windows in zip(encoded, windows, strict=True):
        removed = np.zeros(len(text), bool)
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            removed[start : start + size] = True
        n_runs = int((np.diff(removed.astype(int), prepend=0) == 1).sum())
        yield np.frombuffer(text, np.uint8)[~removed].tobytes(), n_runs


def find_repeated_word_runs(texts, size):
    """Yield each text's maximal word spans covered by windows that occur more than once."""
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    windows = [
        [words[i : i + size] for i in range(len(words) - size + 1)]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for words, doc_windows in zip(tokenized, windows, strict=True):
        repeated = np.zeros(len(words), int)
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            repeated[start : start + size] = 1
        boundaries = np.flatnonzero(np.diff(repeated, prepend=0, append=0)).tolist()
        yield tuple(zip(boundaries[::2], boundaries[1::2], strict=True))


def assert_words_match_brute_force(spark, rows, size, **options):
    docs = corpus.with_clashing_columns(corpus.make_documents(spark, rows))
    actual = with_repeats_removed(docs, report_words=size, **options).collect()
    ids, texts = zip(*rows, strict=True)
    expected_bytes = [kept_bytes for kept_bytes, _ in remove_repeats(texts, 400)]
    actual_counts = Counter(
        (row.doc_id, bytes(row.kept_bytes), tuple(map(tuple, row.word_repeats)))
        for row in actual
    )
    assert actual_counts == Counter(
        zip(ids, expected_bytes, find_repeated_word_runs(texts, size), strict=True)
    )
    corpus.assert_clashing_columns_preserved(actual)


def assert_matches_brute_force(spark, rows, size, **options):
    docs = corpus.with_clashing_columns(corpus.make_documents(spark, rows))
    actual = with_repeats_removed(docs, size, **options).collect()
    expected = remove_repeats([text for _, text in rows], size)
    actual_counts = Counter(
        (row.doc_id, bytes(row.kept_bytes), len(row.repeats)) for row in actual
    )
    assert actual_counts == Counter(
        (doc_id, *rest) for (doc_id, _), rest in zip(rows, expected, strict=True)
    )
    corpus.assert_clashing_columns_preserved(actual)


def test_multikey_quicksort_orders_prefixes_and_zero_bytes():
    rng = random.Random(0)
    strings = [
        bytes(rng.choices(b"\0\0\0\0a\xff", k=rng.randrange(30))) for _ in range(3000)
    ]
    order = multikey_quicksort(Strings.of(strings).digits())
    assert [strings[row] for row in order] == sorted(strings)


@pytest.mark.parametrize("size", [1, 14, 40])
def test_removes_shared_fragments_across_bucket_boundaries(spark, size):
    rng = random.Random(size)
    source = "".join(rng.choices("ab", k=150))

    def sample_fragment():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(size // 2, size + 8)] + rng.choice(
            "cdé"
        )

    texts = [
        "".join(sample_fragment() for _ in range(rng.randint(1, 4))) for _ in range(60)
    ]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, "z"])), size, bucket_size=40
    )


def test_handles_edge_case_rows_boundary_lengths_and_long_texts(spark):
    at_threshold, below_threshold = (
        corpus.generate_text(n, 200).replace("ü", "y")[: 401 - n] for n in (1, 2)
    )
    long_text = corpus.generate_text(3, 70_000)
    texts = [
        corpus.generate_text(4, 200),
        *(
            f"{n}{passage}{n}"
            for n in range(2)
            for passage in (at_threshold, below_threshold)
        ),
        long_text,
        long_text[254_000:262_500],
        "q" * 400,
        "w" * 401,
        f"<{'ab' * 30_000}>",
    ]
    assert_matches_brute_force(spark, corpus.with_edge_case_rows(texts), 400)


def test_whole_characters_option_does_not_split_multibyte_characters(spark):
    docs = corpus.make_documents(
        spark, [(1, "xä shared passage äx"), (2, "yĤ shared passage öy")]
    )
    actual = with_repeats_removed(docs, 10, whole_characters=True).select(
        "doc_id", "kept_bytes"
    )
    assert dict(actual.collect()) == {1: b"xx", 2: b"yy"}


def test_empty_input_returns_no_rows(spark):
    assert with_repeats_removed(corpus.make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [1, 9, 50])
def test_reports_shared_words_across_bucket_boundaries(spark, size):
    rng = random.Random(size)
    source = rng.choices(["a", "aa", "ab", "ba", "é" * 9, "é" * 9 + "a"], k=120)

    def sample_fragment():
        start = rng.randrange(len(source))
        words = [
            *source[start : start + rng.randint(size // 2, size + 8)],
            str(rng.randrange(99)),
        ]
        return "".join(word + rng.choice([" ", " ", "\n", "\t "]) for word in words)

    texts = [
        "".join(sample_fragment() for _ in range(rng.randint(1, 4))) for _ in range(60)
    ]
    assert_words_match_brute_force(
        spark, list(enumerate([*texts, "z"])), size, bucket_size=40
    )


def test_word_repeats_handle_edge_case_rows_boundary_counts_and_long_words(spark):
    at_threshold = corpus.generate_text(1, 50)
    below_threshold = corpus.generate_text(2, 49)
    base_passage = corpus.generate_text(3, 50)
    prefix = corpus.generate_text(5, 30)
    suffix = corpus.generate_text(6, 30)
    texts = [
        corpus.generate_text(4, 200),
        *(
            f"{n} {passage} {n}"
            for n in range(2)
            for passage in (at_threshold, below_threshold)
        ),
        *(base_passage, f"x{base_passage}", f"{base_passage}x"),
        *(f"{n} {prefix} {'z' * 20_000}{n // 2} {suffix}" for n in range(3)),
        "q " * 50,
        "w " * 51,
        f"< {'a b ' * 3000}>",
    ]
    assert_words_match_brute_force(spark, corpus.with_edge_case_rows(texts), 50)


def test_query_counts_repeated_words_below_removal_threshold(spark, tmp_path):
    passage = " ".join(f"w{n}" for n in range(55))
    texts = [
        f"{corpus.generate_text(n, 80)} <{n} {passage} {n}> {corpus.generate_text(-n, 9)}"
        for n in (1, 2)
    ]
    docs = corpus.make_documents(
        spark, enumerate([*texts, corpus.generate_text(3, 200), None])
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.repeated_passages(spark, str(tmp_path))
    counts = actual.select("doc_id", "n_removed", "n_repeated_words", "n_word_spans")
    assert sorted(counts.collect()) == [
        (0, 0, 55, 1),
        (1, 0, 55, 1),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
    ]


def test_query_matches_brute_force_on_sample_data(spark, tiny_folder):
    docs = queries.read_table(spark, tiny_folder, "documents").collect()
    expected = remove_repeats([doc.text for doc in docs], 400)
    sizes = [len(doc.text.encode()) for doc in docs]
    word_counts = [
        (sum(end - start for start, end in runs), len(runs))
        for runs in find_repeated_word_runs([doc.text for doc in docs], 50)
    ]
    assert sorted(queries.repeated_passages(spark, tiny_folder).collect()) == sorted(
        (
            doc.doc_id,
            size,
            size - len(kept_bytes),
            n_runs,
            hashlib.sha256(kept_bytes).hexdigest(),
            *counts,
        )
        for doc, size, (kept_bytes, n_runs), counts in zip(
            docs, sizes, expected, word_counts, strict=True
        )
    )
