"""Tests for the toxicity classifier on held-out documents."""

import pytest

from roundcast.llm import queries
from roundcast.llm.toxicity import ToxicityModel
from tests import brute_force
from tests.llm import corpus

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_detects_unseen_insult_variants_at_any_position(spark):
    # "Zwixq" is an insult made up for this test.
    texts = [
        f"{corpus.generate_text(n, 60)} {'zwixq' * (n % 4 == 0)}{'aeo'[n % 3]}"
        for n in range(120)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(120)] + [
        (0, 0),
        (None, 1),
        (2, None),
        (3, 7),
    ]
    train_docs = corpus.with_clashing_columns(
        corpus.make_documents(spark, corpus.with_edge_case_rows(texts))
    )
    model = ToxicityModel.fit(train_docs, corpus.table(spark, labels, LABELS_SCHEMA))

    long_text = corpus.generate_text(500, 100_000)
    toxic = ["you ZWIXQING fool", f"{long_text} zwixqs"]
    clean = [long_text, *corpus.EDGE_CASE_TEXTS]
    test_docs = corpus.with_clashing_columns(
        corpus.make_documents(spark, enumerate(toxic + clean))
    )
    scored = model.with_toxicity(test_docs).collect()
    assert [row.toxicity >= 0.5 for row in scored] == [
        row.text in toxic for row in scored
    ]
    assert all(0 <= row.toxicity <= 1 for row in scored)
    corpus.assert_clashing_columns_preserved(scored)


@pytest.mark.parametrize(
    ("labels", "share"),
    [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4), ([(1, 0), (2, 1)], 1 / 2)],
)
def test_falls_back_to_class_prior_without_training_signal(spark, labels, share):
    docs = corpus.make_documents(spark, enumerate(["some words", "", None]))
    model = ToxicityModel.fit(docs, corpus.table(spark, labels, LABELS_SCHEMA))
    assert model.probability(b"any text") == pytest.approx(share)
    assert model.with_toxicity(corpus.make_documents(spark, [])).collect() == []


def test_held_out_accuracy_on_sample_data(spark, small_folder):
    labels = queries.read_table(spark, small_folder, "labels").toPandas()
    scores = queries.toxicity_scores(spark, small_folder).toPandas()
    held_out = scores[scores["held_out"]].merge(labels)
    assert len(scores) == 1000
    assert brute_force.auc(held_out["score"], held_out["toxic"]) > 0.9
    assert (held_out["predicted"] == held_out["toxic"]).mean() > 0.93
