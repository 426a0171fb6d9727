"""Tests for the generic operators on skewed inputs where a hot key spans several blocks."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roundcast.operators import lookup, ordered, sampling, temporal
from roundcast.operators.binning import with_bins
from roundcast.operators.components import connected_components
from roundcast.operators.quantiles import exact_quantiles
from tests import brute_force
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def keyed_values():
    rng = random.Random(3)
    keys = ["hot", "hot", "hot", "cold", None]
    return [
        (rng.choice(keys), value, rng.randrange(1, 4))
        for value in rng.sample(range(999), 400)
    ]


def test_hot_key_is_split_into_balanced_blocks(spark):
    df = spark.range(4000).withColumn("key", F.lit("hot"))
    block_sizes = (
        ordered.with_range_blocks(df, "key", "id")
        .groupBy(ordered.BLOCK)
        .count()
        .collect()
    )
    assert len(block_sizes) == 4 and max(size for _, size in block_sizes) < 1500


def test_running_sums_continue_across_blocks(spark, keyed_values):
    df = spark.createDataFrame(keyed_values, "key string, value int, n bigint")

    def sum_below(key, upper_bound):
        return sum(
            n
            for row_key, value, n in keyed_values
            if row_key == key and value < upper_bound
        )

    assert_same_rows(
        ordered.with_running_sums(df, ["key"], ["value"], ["n"]),
        [
            (key, value, n, sum_below(key, value), sum_below(key, math.inf))
            for key, value, n in keyed_values
        ],
    )


def test_quantiles_are_exact(spark):
    rng = np.random.default_rng(6)
    groups = {
        "spread": rng.normal(0, 1000, 500).tolist(),
        "one bucket": (250 + rng.random(300) / 1000).tolist(),
        "ties": [0.0] * 100 + [7.0] * 100,
        None: [-3.5],
    }
    values = [(key, value) for key, group in groups.items() for value in [*group, None]]
    df = spark.createDataFrame(
        [*values, ("no values", None)], "key string, value double"
    )
    actual = exact_quantiles(df, ["key"], "value", low=0, middle=0.5, high=0.9, top=1)
    assert_same_rows(
        actual,
        [(key, *np.quantile(group, [0, 0.5, 0.9, 1])) for key, group in groups.items()],
    )


def test_previous_value_is_forward_filled_across_null_and_empty_blocks(spark):
    values = [(1, "a"), (2, None), (15, None), (47, "b"), (48, "c")]
    df = spark.createDataFrame(values, "t int, v string")
    actual = ordered.with_previous(df, [], ["t"], "v", F.expr("t div 10")).select(
        "t", "previous"
    )
    assert_same_rows(actual, [(1, None), (2, "a"), (15, "a"), (47, "a"), (48, "b")])


def test_span_join_excludes_start_tick_and_resolves_overlaps_by_priority(spark):
    spans = [
        (1, 5, 100, 20_000),
        (1, 2, 8_000, 9_000),
        (1, 9, -(2**62), 2**62),
        (1, 0, 70, 60),
    ]
    expected = {
        100: 9,
        101: 5,
        8_000: 5,
        8_001: 2,
        9_000: 2,
        9_001: 5,
        20_000: 5,
        2**62: 9,
        65: 9,
    }
    expected |= {-(2**62): None, 2**63 - 1: None}
    points = [(1, tick) for tick in expected] * 2 + [(2, 101)]
    joined = temporal.join_spans(
        spark.createDataFrame(points, "match_id bigint, tick bigint"),
        spark.createDataFrame(spans, ["match_id", "seq", "start_tick", "end_tick"]),
        prefer="seq",
        how="left",
    )
    assert_same_rows(
        joined.select("tick", "seq"), [*expected.items()] * 2 + [(101, None)]
    )


def test_span_join_scales_linearly_for_long_match(spark):
    """A cross join of these points and spans would produce four billion rows."""
    spans = spark.range(20_000).selectExpr(
        "1L AS match_id",
        "id AS round",
        "id * 5000 AS start_tick",
        "id * 5000 + 4000 AS end_tick",
    )
    points = spark.range(200_000).selectExpr("1L AS match_id", "id * 500 AS tick")
    joined = temporal.join_spans(points, spans, prefer="round")
    assert joined.count() == joined.where("round = tick div 5000").count() == 160_000


def test_salted_lookup_keeps_every_row_once(spark, keyed_values):
    df = spark.createDataFrame(keyed_values, "key string, value int, n bigint")
    lookup_df = spark.createDataFrame(
        [("hot", 1), (None, 2), ("unused", 3)], "key string, code int"
    )
    joined = lookup.join_lookup(
        df, lookup_df, ["key"], lookup.measure_table_bytes(lookup_df)
    )
    codes = {"hot": 1, None: 2}
    assert_same_rows(joined, [(*row, codes.get(row[0])) for row in keyed_values])


def test_table_size_includes_string_length(spark):
    short_df, long_df = (
        spark.range(10).select(F.lit("x" * n).alias("text")) for n in (1, 1001)
    )
    assert (
        lookup.measure_table_bytes(long_df) - lookup.measure_table_bytes(short_df)
        == 10_000
    )


def test_bins_are_monotonic_and_isolate_frequent_values(spark):
    df = spark.range(3000).selectExpr(
        "'m' AS key", "if(id % 3 = 0, 0.5D, id / 3001) AS value"
    )
    binned = with_bins(df, ["key"], "value", bits=4).toPandas().sort_values("value")
    assert binned["bin"].is_monotonic_increasing
    tied_bin = binned.loc[binned["value"] == 0.5, "bin"].unique().item()
    bin_sizes = binned["bin"].value_counts()
    assert (
        bin_sizes[tied_bin] == 1000 and bin_sizes.drop(tied_bin).max() <= 3000 / 16 + 2
    )


def test_connected_components_with_long_chains_and_hubs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 5000), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((900, leaf) for leaf in range(600, 800)),
    ]
    edges += [tuple(rng.sample(range(100), 2)) for _ in range(50)]
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    assert_same_rows(actual, brute_force.components(edges).items())


@pytest.mark.parametrize("n_rows", [0, 1, 11, 15, 100_001])
def test_holdout_size_is_one_fifth_rounded_up(spark, n_rows):
    split_df = sampling.with_holdout(spark.range(n_rows).toDF("row_id"))
    assert split_df.where("split = 'validation'").count() == -(-n_rows // 5)


def test_holdout_depends_on_seed_but_not_partitioning(spark):
    def get_holdout_ids(input_df, seed):
        split_df = sampling.with_holdout(input_df.toDF("row_id"), seed=seed)
        return {row.row_id for row in split_df.where("split = 'validation'").collect()}

    df = spark.range(10_000)
    holdout_ids = get_holdout_ids(df, 42)
    assert (
        holdout_ids
        == get_holdout_ids(df.orderBy(F.desc("id")).repartition(7), 42)
        != get_holdout_ids(df, 43)
    )
    assert all(
        150 < n < 250
        for n in Counter(row_id // 1000 for row_id in holdout_ids).values()
    )


def test_group_holdout_assigns_each_group_to_one_split(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 1000, 'big', concat('f', id % 40)) AS demo_file"
    )
    assignments = sampling.with_group_holdout(df, ["demo_file"]).distinct().collect()
    assert Counter(row.split for row in assignments) == {"train": 32, "validation": 9}


@pytest.mark.parametrize("n_rows", [3, 13, 30_002])
def test_stratified_folds_are_balanced_within_each_label(spark, n_rows):
    df = spark.range(n_rows).selectExpr("id AS row_id", "int(id % 3 = 0) AS label")
    assignments = (
        sampling.with_stratified_folds(df, "label").toPandas().sort_values("row_id")
    )
    for _, folds in assignments.groupby("label")["fold"]:
        fold_sizes = np.bincount(folds, minlength=5)
        assert len(fold_sizes) == 5 and fold_sizes.max() - fold_sizes.min() <= 1
        if len(folds) >= 1000:
            assert (folds.diff() == 0).mean() == pytest.approx(
                0.2, abs=2 / math.sqrt(len(folds))
            )


def test_row_ids_are_unique_for_duplicates_and_independent_of_partitioning(spark):
    df = spark.range(300).selectExpr("if(id < 100, NULL, id % 50) AS a")
    rows_with_ids = sorted(sampling.with_row_ids(df).collect())
    assert [row.row_id for row in rows_with_ids] == list(range(300))
    assert rows_with_ids == sorted(sampling.with_row_ids(df.repartition(7)).collect())


def test_duplicate_rows_of_hot_key_are_spread_across_partitions(spark):
    df = spark.range(0, 2000, numPartitions=16).select(F.lit("hot").alias("key"))
    joined = lookup.measure_and_join_lookup(
        df, spark.sql("SELECT 'hot' AS key, 1 AS n"), ["key"]
    )
    partition_sizes = [
        n for _, n in joined.groupBy(F.spark_partition_id()).sum("n").collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 1000


@pytest.mark.parametrize(
    "value", ["text", "binary(text)", "array(text)", "map(1, binary(text))"]
)
def test_long_values_count_in_full_towards_the_broadcast_limit(spark, value):
    text_df = spark.range(3).selectExpr("repeat('x', 1000) AS text")
    assert (
        3000
        < lookup.measure_table_bytes(text_df.selectExpr(f"{value} AS value"))
        < 3300
    )


def test_lookup_preserves_columns_of_any_name_and_type(spark):
    df = spark.range(20).selectExpr(
        "0 AS k", "id _key", "id _salt", "id `a.b`", "map(1, id) m"
    )
    joined = lookup.measure_and_join_lookup(
        df, spark.range(1).selectExpr("0 AS k", "7 AS found"), ["k"]
    )
    assert_same_rows(joined, [(*row, 7) for row in df.collect()])
