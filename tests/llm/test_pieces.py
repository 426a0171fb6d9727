"""Test n-best segmentations against dynamic programming, and round trips against SentencePiece."""

import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roundcast.llm import pieces, queries
from tests.llm import corpus


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    )


def best_scores(model, text, n):
    """Compute the n best segmentation scores by tracking the top n for every prefix of the text."""
    piece_scores = {
        piece.decode(): model.log_probabilities[i] for i, piece in model.pieces.items()
    }
    text, byte_score = f" {text}" if text else "", model.log_probabilities[
        model.byte_ids[0]
    ]
    prefix_scores = [[0.0]]
    for end, character in enumerate(text, 1):
        piece_scores.setdefault(character, byte_score * len(character.encode()))
        starts = (
            start
            for start in range(max(0, end - 16), end)
            if text[start:end] in piece_scores
        )
        candidates = [
            score + piece_scores[text[start:end]]
            for start in starts
            for score in prefix_scores[start]
        ]
        prefix_scores.append(sorted(candidates, reverse=True)[:n])
    return prefix_scores[-1]


@pytest.mark.parametrize("n_best", [1, 4, 30])
def test_n_best_segmentations_match_reference_and_round_trip(
    spark, model, library, n_best
):
    texts = [
        corpus.generate_text(0, 80),
        "the the the the",
        "  two  spaces ",
        "a" * 300,
        "梦ำ𠜎é\n",
    ]
    rows = corpus.with_edge_case_rows(texts)
    docs_df = corpus.with_clashing_columns(corpus.make_documents(spark, rows))
    alternative_ids = F.transform(
        "alternatives", lambda alt: pieces.alternative_ids(F.col("ids"), alt)
    )
    encoded_df = pieces.with_pieces(docs_df, model, n_best).withColumn(
        "others", alternative_ids
    )
    results = pieces.with_decoded(encoded_df, model).collect()
    assert len(results) == len(rows)
    corpus.assert_clashing_columns_preserved(results)
    for row in results:
        paths, scores = [row.ids, *row.others], [
            row.score,
            *(alt.score for alt in row.alternatives),
        ]
        assert scores == best_scores(model, row.text, n_best)
        assert scores == [model.log_probabilities[path].sum() for path in paths]
        assert len(set(map(tuple, paths))) == len(paths)
        assert (
            {library.decode(path) for path in paths if path}
            <= {row.decoded}
            == {row.text or ""}
        )


def test_encoding_long_texts_and_words_is_batch_independent(model, library):
    texts = [corpus.generate_text(1, 200_000).encode(), b"ab" * 5000, b"x"]
    for text, (ids, *rest) in zip(texts, model.encode(texts, 3), strict=True):
        ((unbatched_ids, *unbatched_rest),) = model.encode([text], 3)
        assert (ids.tolist(), rest) == (unbatched_ids.tolist(), unbatched_rest)
        assert library.decode(ids.tolist()).encode() == text


def test_decode_handles_special_invalid_and_null_ids(spark, model, library):
    hello_ids = library.encode("Hello, wörld")
    id_lists = [[1, *hello_ids, 2], [None, -1, 10**6], [model.byte_ids[0xC3]], [], None]
    decoded_df = pieces.with_decoded(
        corpus.table(spark, zip(id_lists), "ids array<int>"), model
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        "Hello, wörld",
        "",
        "�",
        "",
        None,
    ]


def test_flags_failed_round_trip(spark):
    result_df = queries.encode_and_verify(
        corpus.make_documents(spark, [(1, "a\u2581b"), (2, None)])
    )
    assert dict(result_df.select("doc_id", "round_trip").collect()) == {
        1: False,
        2: True,
    }


def test_empty_input_and_empty_text(spark, model):
    assert queries.encode_and_verify(corpus.make_documents(spark, [])).collect() == []
    assert [(len(ids), *rest) for ids, *rest in model.encode([b""], 4)] == [
        (0, 0.0, [])
    ]


def test_all_sample_documents_round_trip(spark, tiny_folder):
    results = queries.nbest_segmentations(spark, tiny_folder).collect()
    assert len(results) == 200 and all(row.round_trip for row in results)
