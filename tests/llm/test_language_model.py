"""Test the Pitman-Yor sampler against exact posteriors, and scores against reference counts."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from roundcast.llm import queries, restaurants
from roundcast.llm.language_model import PitmanYor, score_documents
from roundcast.llm.messages import pack, unpack
from tests.llm import corpus


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def test_pack_unpack_preserves_values_and_dtypes():
    columns = [
        np.arange(70_000, dtype=np.uint64) << 40,
        np.zeros(3, np.float32),
        np.zeros(0, int),
    ]
    for original, unpacked in zip(columns, unpack(pack(*columns)), strict=True):
        assert (
            original.dtype == unpacked.dtype and original.tolist() == unpacked.tolist()
        )


@pytest.mark.parametrize(
    ("customers", "weight"), [(5, 0.7), (600, 0.5), (600, 60), (600, 5000)]
)
def test_sampled_table_counts_match_exact_moments(customers, weight):
    counts = np.arange(customers + 1)
    log_weights = restaurants.log_seatings(0.8, customers)[
        customers
    ] + counts * math.log(weight)
    mean = np.average(counts, weights=np.exp(log_weights - log_weights.max()))
    variance = np.average(
        (counts - mean) ** 2, weights=np.exp(log_weights - log_weights.max())
    )
    ones = np.ones(20_000, int)
    rng = np.random.default_rng(0)
    samples = restaurants.sample_table_counts(customers * ones, weight * ones, 0.8, rng)
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.var() == pytest.approx(variance, rel=0.15)


def test_sweeps_converge_to_chinese_restaurant_process_posterior():
    dishes = [0, 0, 1, 0, 1, 0]
    parent_probs = [0.1, 0.4]
    discount = 0.6
    strength = 1.5
    exact_weights = {(0, 0): 1.0}
    for n, dish in enumerate(dishes):
        previous_weights = exact_weights
        exact_weights = defaultdict(float)
        for table_counts, weight in previous_weights.items():
            incremented_counts = tuple(
                count + (other == dish) for other, count in enumerate(table_counts)
            )
            exact_weights[incremented_counts] += (
                weight * (strength + discount * sum(table_counts)) * parent_probs[dish]
            )
            exact_weights[table_counts] += weight * (
                dishes[:n].count(dish) - discount * table_counts[dish]
            )
    expected = np.average(
        list(exact_weights), axis=0, weights=list(exact_weights.values())
    )

    words = list(np.array(list(product(range(20_000), dishes)), np.uint64).T)
    empty_keys = np.zeros(0, np.uint64)
    empty_counts = np.zeros(0, int)
    cells, cell_indices, _ = restaurants.Restaurants.of(
        words, restaurants.ShardLayout(1, empty_keys, empty_keys)
    )
    customer_counts = np.bincount(cell_indices)
    dish_by_cell = np.zeros_like(cells.restaurant_of)
    dish_by_cell[cell_indices] = words[1]
    state = (
        customer_counts,
        np.ones_like(customer_counts),
        restaurants.Totals(empty_keys, empty_counts, empty_counts),
    )
    rng = np.random.default_rng(0)
    table_counts = cells.reseat(
        *state, np.take(parent_probs, dish_by_cell), discount, strength, 10, rng
    )
    assert [
        table_counts[dish_by_cell == dish].mean() for dish in (0, 1)
    ] == pytest.approx(expected, rel=0.02)


@pytest.mark.parametrize("order", [2, 3])
def test_probabilities_sum_to_one_with_sharded_hot_keys(spark, order):
    rng = random.Random(0)
    train_texts = [
        " ".join(rng.choices(["a b", "a b", "a", "c"], k=20)) for _ in range(60)
    ]
    # These sequences cover every n-gram; "?" represents all out-of-vocabulary words.
    sequences = [
        words for length in range(order + 2) for words in product("abc?", repeat=length)
    ]
    rows = [
        *((-n, text) for n, text in enumerate(train_texts, 1)),
        *enumerate(map(" ".join, sequences)),
    ]
    model = PitmanYor(order, burn_in_rounds=0, n_samples=2, tokens_per_shard=1000)
    result_df = score_documents(
        corpus.make_documents(spark, rows), F.col("doc_id") < 0, model
    )
    probs = {
        sequences[row.doc_id]: 10**row.score
        for row in result_df.collect()
        if row.doc_id >= 0
    }
    assert probs["a", "b"] > 20 * probs["c", "b"]

    # Grouped by final context, each length's probabilities give the next's: a geometric series.
    states = list(product("abc?", repeat=order - 1))
    transitions = np.zeros((len(states),) * 2)
    for (n, state), word in product(enumerate(states), "abc?"):
        transitions[n, states.index((*state[1:], word))] = (
            probs[*state, word] / probs[state]
        )
    long_text_mass = np.linalg.solve(
        np.eye(len(states)) - transitions.T, [probs[state] for state in states]
    )
    short_text_mass = sum(
        prob for words, prob in probs.items() if len(words) < order - 1
    )
    assert short_text_mass + long_text_mass.sum() == pytest.approx(1, abs=1e-5)


def assert_counts_are_exact(results, rows, is_training):
    counts = Counter(
        token for n, text in rows if is_training(n) for token in tokenize(text)
    )
    total = counts.total()
    frequencies_by_doc = defaultdict(list)
    for doc_id, text in rows:
        frequencies_by_doc[doc_id] += [counts[token] for token in tokenize(text)]
    assert len(results) == len(frequencies_by_doc)
    for doc_id, n_tokens, n_known, train_tokens, unigram_score in results:
        frequencies = np.array(frequencies_by_doc[doc_id])
        assert (n_tokens, n_known, train_tokens) == (
            len(frequencies),
            (frequencies > 0).sum(),
            total,
        )
        expected_score = np.log10(
            (frequencies + 0.1) / (total + 0.1 * (len(counts) + 1))
        ).sum()
        assert unigram_score == pytest.approx(expected_score, rel=1e-12)


@pytest.mark.parametrize("n_training", [5, 0])
def test_scores_edge_case_rows(spark, n_training):
    rows = corpus.with_edge_case_rows(
        [corpus.generate_text(0, 50), corpus.generate_text(1, 100_000), "A a Ä ä"]
    )
    docs_df = corpus.with_clashing_columns(corpus.make_documents(spark, rows))
    model = PitmanYor(burn_in_rounds=0, n_samples=1)
    result_df = score_documents(docs_df, F.col("doc_id") < n_training, model)
    counts_df = result_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "unigram_score"
    )
    assert_counts_are_exact(
        counts_df.collect(),
        rows,
        lambda doc_id: doc_id is not None and doc_id < n_training,
    )
    scores = [row.score for row in result_df.collect()]
    assert all(-math.inf < score < 0 if n_training else score == 0 for score in scores)


def test_empty_input(spark):
    model = PitmanYor(burn_in_rounds=0, n_samples=1)
    assert (
        score_documents(corpus.make_documents(spark, []), F.lit(True), model).collect()
        == []
    )


def test_model_outperforms_baseline_on_held_out_documents(spark, small_folder):
    results = queries.language_model_scores(spark, small_folder).collect()
    rows = (
        queries.read_table(spark, small_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {row.doc_id for row in results if row.held_out}
    count_rows = [(row.doc_id, *row[2:6]) for row in results]
    assert_counts_are_exact(count_rows, rows, lambda doc_id: doc_id not in held_out_ids)
    assert sum(row.score - row.base_score for row in results if row.held_out) > 0
