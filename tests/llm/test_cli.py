"""End-to-end tests of the text CLI with Parquet input and output. All texts are synthetic."""

import numpy as np
import pytest

from roundcast.llm.cli import main
from roundcast.llm.warc import Archive
from tests.llm import corpus

TEXTS = [
    corpus.generate_text(0, 200),
    corpus.generate_text(0, 200),
    corpus.generate_text(1, 200),
    "hi",
    "> hi\nho",
]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Write one table that serves as documents, labels, benchmark items, pages and messages."""
    path = f"{tmp_path_factory.mktemp('cli')}/table"
    extra_columns = [
        "int(doc_id = 2) toxic",
        "doc_id item_id",
        "doc_id page_id",
        "'u' url",
        "text html",
    ]
    corpus.make_documents(spark, enumerate(TEXTS)).selectExpr(
        "*", *extra_columns
    ).write.parquet(path)
    return path


@pytest.mark.parametrize(
    ("command", "summary", "wanted"),
    [
        ("filter", "max(doc_id)", 2),
        ("deduplicate", "sum(doc_id)", 9),
        ("cut-repeats", "count_if(clean_text = '')", 2),
        ("decontaminate --benchmark TABLE", "count_if(contaminated)", 5),
        ("toxicity --labels TABLE", "max_by(doc_id, toxicity)", 2),
        ("perplexity --train-on doc_id=3", "max(train_tokens)", 2),
        ("chats --order doc_id --role source", "max(size(messages))", 2),
    ],
)
def test_command_writes_expected_output(
    spark, table, tmp_path, command, summary, wanted
):
    subcommand, *options = (table if arg == "TABLE" else arg for arg in command.split())
    main([subcommand, table, f"{tmp_path}/out", *options])
    assert (
        spark.read.parquet(f"{tmp_path}/out").selectExpr(summary).first()[0] == wanted
    )


def test_encode_decode_round_trip(spark, table, tmp_path):
    main(["encode", table, f"{tmp_path}/ids"])
    main(["decode", f"{tmp_path}/ids", f"{tmp_path}/texts"])
    decoded_df = spark.read.parquet(f"{tmp_path}/texts").select("doc_id", "decoded")
    assert sorted(decoded_df.collect()) == list(enumerate(TEXTS))


def test_count_tokens_and_archive_commands(spark, table, tmp_path):
    np.array([5, 5, 0, 5, 0], "<u2").tofile(tmp_path / "tokens.bin")
    main(["count-tokens", str(tmp_path), f"{tmp_path}/counts", "--separator", "0"])
    counts_df = spark.read.parquet(f"{tmp_path}/counts").select("document", "n_tokens")
    assert sorted(counts_df.collect()) == [(0, 2), (1, 1)]
    main(["archive", table, f"{tmp_path}/archive"])
    assert Archive(spark, f"{tmp_path}/archive").index().count() == len(TEXTS)


def test_rejects_missing_input_and_existing_output(table, tmp_path, capsys):
    for paths, expected_error in [
        ((table, table), "exists"),
        ((f"{tmp_path}/no",) * 2, "not found"),
    ]:
        with pytest.raises(SystemExit):
            main(["filter", *paths])
        assert expected_error in capsys.readouterr().err
