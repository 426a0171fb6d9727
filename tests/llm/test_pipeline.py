"""Test the corpus pipeline on documents with injected data quality issues."""

import pytest

import corpus_pipeline
from roundcast.llm import pieces
from tests.compare import assert_same_rows
from tests.llm import corpus

ITEM = corpus.generate_text(1000, 40)
SHARED = corpus.generate_text(1001, 150)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = corpus.table(spark, [(1, ITEM)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder):
    clean_texts = {n: corpus.generate_text(n, 200 + 20 * n) for n in range(40)}
    unique_texts = {n: corpus.generate_text(n, 900) for n in (52, 53, 55)}
    dirty_texts = {
        50: clean_texts[9].upper().replace(" ", "!! "),
        51: clean_texts[5].replace("\n", " "),
        52: f"{unique_texts[52]}({SHARED})",
        53: f"{unique_texts[53]}[{SHARED}]",
        54: f"{corpus.generate_text(54, 150)} {ITEM}",
        55: f"{unique_texts[55]} {ITEM.rstrip('.,')}",
        **dict(enumerate(corpus.EDGE_CASE_TEXTS, 60)),
    }
    rows = [*(clean_texts | dirty_texts).items(), (0, clean_texts[0])]
    corpus.make_documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    result_df = pieces.with_decoded(
        corpus_pipeline.run(spark, folder), pieces.PieceModel.load()
    )
    expected = clean_texts | {
        52: f"{unique_texts[52]}()",
        53: f"{unique_texts[53]}[]",
        55: f"{unique_texts[55]} ",
    }
    assert sorted(result_df.select("doc_id", "decoded").collect()) == sorted(
        expected.items()
    )


@pytest.mark.parametrize(
    ("name", "passage"),
    [("suffix_array_dedup", SHARED), ("benchmark_decontamination", ITEM)],
)
def test_cleaning_stages_preserve_edge_case_rows_and_other_columns(
    spark, folder, name, passage
):
    unchanged_rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, "no id"),
    ]
    unique_text = corpus.generate_text(7, 1000)
    passage = passage.rstrip(".,")
    rows = [*unchanged_rows, (20, passage), (21, f"{unique_text} {passage}")]
    docs_df = corpus.with_clashing_columns(corpus.make_documents(spark, rows))
    docs_df = docs_df.withColumnsRenamed({"lang": "repeats", "source": "contaminated"})
    result_df = STAGES[name](spark, docs_df, folder)
    expected_df = corpus.with_clashing_columns(
        corpus.make_documents(spark, [*unchanged_rows, (21, f"{unique_text} ")])
    )
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df, expected_df.collect())


def test_dedup_applies_length_threshold_to_short_word_passages(spark, folder):
    long_passage, short_passage = (
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in (("a", 51), ("b", 49))
    )
    texts = [
        f"({long_passage})",
        f"[{long_passage}]",
        f"({short_passage})",
        f"[{short_passage}]",
    ]
    result_df = STAGES["suffix_array_dedup"](
        spark, corpus.make_documents(spark, enumerate(texts)), folder
    )
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == [
        "()",
        "[]",
        *texts[2:],
    ]


def test_empty_input(spark, folder):
    corpus.make_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
