"""Test benchmark contamination detection against a brute-force sliding-window search."""

import random

import pytest

from roundcast.llm import queries, statements
from roundcast.llm.decontamination import with_contamination
from roundcast.llm.suffix_automaton import WindowMatcher
from tests.llm import corpus

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = " ".join(f"q{n}" for n in range(20))


@pytest.mark.parametrize("seed", range(30))
def test_automaton_finds_all_matching_windows(seed):
    rng = random.Random(seed)
    sequences = ["".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(8)]
    items = [
        (n, words, rng.randint(1, len(words))) for n, words in enumerate(sequences)
    ]
    text = "".join(rng.choices([*"abcx", *sequences], k=30))
    expected = [
        (item_id, (start, start + window_size))
        for item_id, words, window_size in items
        for start in range(len(text) - window_size + 1)
        if text[start : start + window_size] in words
    ]
    spans, item_ids, _ = WindowMatcher(items).search(text)
    assert set(spans) == {span for _, span in expected}
    assert item_ids == {item_id for item_id, _ in expected}


@pytest.mark.parametrize("bytes_per_automaton", [1000, 40])
def test_counts_and_removes_matches(spark, bytes_per_automaton):
    items = [
        (10, QUESTION),
        (9, "Q3 q4"),
        (9, "Q3 q4"),
        (None, "nameless"),
        (1, None),
        (2, "?!"),
    ]
    thirteen_gram = ", ".join(f"Q{n}" for n in range(5, 18))
    texts = [
        f"é ({QUESTION}) b",
        thirteen_gram + " pad" * 247,
        thirteen_gram + " pad" * 248,
        thirteen_gram.removesuffix(", Q17"),
        "pad " * 300_000 + "NAMELESS",
    ]
    rows = corpus.with_edge_case_rows(texts)
    docs_df = corpus.with_clashing_columns(corpus.make_documents(spark, rows))
    benchmark_df = corpus.table(spark, items, ITEMS_SCHEMA)
    results = with_contamination(
        docs_df, benchmark_df, bytes_per_automaton=bytes_per_automaton
    ).collect()
    results_by_text = {
        row.text: (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
            row.clean_text,
        )
        for row in results
    }
    assert [results_by_text[text] for text in [*texts, None, ""]] == [
        (22, 20, ["10", "9"], True, "é () b"),
        (260, 13, ["10"], True, " pad" * 247),
        (261, 13, ["10"], False, " pad" * 248),
        (12, 0, [], False, texts[3]),
        (300_001, 1, [], False, "pad " * 300_000),
        (0, 0, [], False, None),
        (0, 0, [], False, ""),
    ]
    assert len(results) == len(rows) and max(row.longest_match for row in results) == 20
    corpus.assert_clashing_columns_preserved(results)


def test_duplicate_hot_key_rows_get_matches_from_all_automata(spark, as_if_large):
    items = [(n, f"item{n} answer{n}") for n in range(6)]
    text = " and ".join(text for _, text in items)
    docs_df = corpus.with_clashing_columns(
        corpus.make_documents(spark, [(1, text)] * 30 + [(1, "and")])
    )
    benchmark_df = corpus.table(spark, items, ITEMS_SCHEMA)
    results = with_contamination(
        docs_df, benchmark_df, bytes_per_automaton=30
    ).collect()
    expected = [(0, []), *[(12, list("012345"))] * 30]
    assert sorted((row.n_hit, row.item_ids) for row in results) == expected
    corpus.assert_clashing_columns_preserved(results)


def test_documents_are_read_once_for_any_number_of_automata(spark):
    items = [(n, f"item{n} answer{n}") for n in range(6)]
    read_count = spark.sparkContext.accumulator(0)

    def track_read(row):
        read_count.add(1)
        return row

    docs_df = (
        spark.sparkContext.parallelize(items, 2)
        .map(track_read)
        .toDF("doc_id bigint, text string")
    )
    result_df = with_contamination(
        docs_df, corpus.table(spark, items, ITEMS_SCHEMA), bytes_per_automaton=30
    )
    assert sorted(row.item_ids for row in result_df.collect()) == [
        [str(n)] for n in range(6)
    ]
    assert read_count.value == len(items)


def test_short_item_matches_at_coverage_threshold(spark):
    docs_df = corpus.make_documents(spark, [(1, "x b c d e x"), (2, "x b c d x")])
    result_df = with_contamination(
        docs_df, corpus.table(spark, [(1, "a b c d e")], ITEMS_SCHEMA), 13, 0.8
    )
    assert dict(result_df.select("doc_id", "n_hit").collect()) == {1: 4, 2: 0}


def test_empty_tables(spark):
    empty_benchmark_df = corpus.table(spark, [], ITEMS_SCHEMA)
    assert (
        with_contamination(
            corpus.make_documents(spark, []), empty_benchmark_df
        ).collect()
        == []
    )
    assert (
        with_contamination(
            corpus.make_documents(spark, [(1, "a b")]), empty_benchmark_df
        )
        .first()
        .n_hit
        == 0
    )


def test_query_matches_reference_sql(spark, small_folder):
    result_df = queries.benchmark_contamination(spark, small_folder)
    corpus.assert_matches_sql(result_df, statements.CONTAMINATION_SQL, small_folder)
