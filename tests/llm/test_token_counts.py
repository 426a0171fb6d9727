"""Tests for token file indexing, checked against a sequential scan for separators."""

import numpy as np
import pytest

from roundcast.llm.token_counts import index_token_files


def iter_document_spans(file_name, tokens, separator):
    start = doc_index = 0
    for offset, token in enumerate(tokens):
        if token == separator:
            yield file_name, doc_index, start, offset - start, True
            start, doc_index = offset + 1, doc_index + 1
    if start < len(tokens):
        yield file_name, doc_index, start, len(tokens) - start, False


@pytest.mark.parametrize(
    ("dtype", "separator", "tokens_per_block"),
    [("<u2", 256, 7), ("<u2", 0, 1), (">u4", 70_000, 999)],
)
def test_indexes_documents_across_block_boundaries(
    spark, tmp_path, dtype, separator, tokens_per_block
):
    files = {
        "mixed.bin": np.random.default_rng(0)
        .choice([separator, 1, 1, 2, 257], 500)
        .tolist(),
        "one long + 100%.bin": [5] * 300 + [separator],
        "unterminated.bin": [separator, 3, 4],
        "only separators.bin": [separator] * 15,
        "none.bin": [9] * 21,
        "empty.bin": [],
    }
    for name, tokens in files.items():
        # Append a trailing byte to some files to simulate a truncated write.
        (tmp_path / name).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\1" * (name < "n")
        )
    (tmp_path / "notes.txt").write_text("not tokens")
    actual = index_token_files(
        spark, str(tmp_path), separator, dtype, "*.bin", tokens_per_block
    )
    assert sorted(
        (row.file.rsplit("/", 1)[1], *row[1:]) for row in actual.collect()
    ) == sorted(
        row
        for name, tokens in files.items()
        for row in iter_document_spans(name, tokens, separator)
    )


def test_handles_empty_folder_and_rejects_out_of_range_separator(spark, tmp_path):
    assert index_token_files(spark, str(tmp_path), 0).collect() == []
    with pytest.raises(ValueError, match="does not fit"):
        index_token_files(spark, str(tmp_path), 70_000)
