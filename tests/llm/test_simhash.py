"""Tests for SimHash fingerprints and near-duplicate groups, checked against brute force."""

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from roundcast.llm import pigeonhole, simhash
from tests import brute_force
from tests.llm import corpus


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_groups(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return brute_force.components(
        [(a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance]
    )


@pytest.fixture(scope="module")
def rows():
    long_text = corpus.generate_text(0, 3000)
    near_duplicates = [
        f"{long_text} {corpus.generate_text(n, 2 * n)}" for n in range(12)
    ]
    unrelated = [corpus.generate_text(n, 40) for n in range(20, 40)]
    uppercased = unrelated[0].upper().replace("Ü", "ü")
    return corpus.with_edge_case_rows(
        [*near_duplicates, *unrelated, uppercased, "a b", "A\tB"]
    )


def test_groups_and_deduplicates_edge_case_rows(spark, rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = brute_force_groups(fingerprints, 2)
    min_doc_ids = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True):
        if doc_id is not None:
            group = components.get(fingerprint, fingerprint)
            min_doc_ids[group] = min(doc_id, min_doc_ids.get(group, doc_id))
    docs = corpus.with_clashing_columns(corpus.make_documents(spark, rows))
    assert components
    assert Counter(
        map(tuple, simhash.find_near_duplicate_groups(docs).collect())
    ) == Counter(
        (
            doc_id,
            f"{fingerprint:016x}",
            min_doc_ids.get(components.get(fingerprint, fingerprint)),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True)
    )

    deduplicated = simhash.drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*min_doc_ids.values(), None]
    )
    corpus.assert_clashing_columns_preserved(deduplicated)


@pytest.mark.parametrize(
    ("distance", "max_bucket_size"), [(2, 1024), (2, 3), (7, 1024)]
)
def test_spanning_edges_preserve_connectivity_in_dense_clusters(
    spark, distance, max_bucket_size
):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(600):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
        )
        values.append(rng.choice(values) ^ flip_mask)
    signed_values = np.array(list(set(values)), np.uint64).view(np.int64).tolist()
    fingerprints = corpus.table(spark, zip(signed_values), "fingerprint bigint")
    edges = pigeonhole.find_spanning_edges(
        fingerprints, distance, max_bucket_size
    ).collect()
    actual = brute_force.components([(a % 2**64, b % 2**64) for a, b in edges])
    assert actual == brute_force_groups(values, distance)


def test_allocates_minimum_cost_thresholds_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 200, 5)).cumsum(axis=2)
    allocations = [units for units in product(range(5), repeat=3) if sum(units) == 4]
    for query, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        optimal = min(
            (costs[range(3), query, units].sum(), units) for units in allocations
        )
        assert tuple(thresholds + 1) == optimal[1]


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = np.tile(rng.random((2000, 2)) < 0.5, 32) ^ (rng.random((2000, 64)) < 0.2)
    partitions = pigeonhole.group_correlated_bits(
        bits.T.astype(int) @ bits, len(bits), 2
    )
    assert sorted(map(sorted, partitions)) == [
        list(range(0, 64, 2)),
        list(range(1, 64, 2)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.find_near_duplicate_groups(corpus.make_documents(spark, [])).collect()
        == []
    )
