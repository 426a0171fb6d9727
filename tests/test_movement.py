"""Tests for pairing consecutive player states and the movement report built on those pairs."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from roundcast.analytics.players import compute_movement_stats
from roundcast.operators import ordered
from tests.compare import assert_same_rows
from tests.made_up import frame

TICKS_PER_BLOCK = ordered.TICKS_PER_BLOCK


def make_player_state(tick, x, **overrides):
    """Build a synthetic state row for a living player on the x-axis."""
    defaults = {
        "match_id": 1,
        "steamid": 7,
        "is_alive": True,
        "is_warmup_period": False,
    }
    return (
        defaults
        | {"tick": tick, "round_start_time": 0.0, "x": x, "y": 0.0, "z": 0.0}
        | overrides
    )


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each DataFrame staged while pairing states."""
    plans, original_stage = [], ordered.stage

    def capture_plan_and_stage(rows, purpose):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return original_stage(rows, purpose)

    monkeypatch.setattr(ordered, "stage", capture_plan_and_stage)
    return plans


def test_states_are_sorted_once_after_shuffle(spark, stored_plans):
    compute_movement_stats(
        frame(
            spark,
            "player_ticks",
            [make_player_state(0, 0.0), make_player_state(64, 3.0)],
        )
    )
    after_shuffle, before_shuffle = stored_plans[0].split("Exchange")
    assert after_shuffle.count("Sort [") == 1 and "Aggregate" not in after_shuffle
    assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle


@pytest.mark.parametrize("n_splits", [4, 8])
def test_parallelism_scales_with_length_of_single_series(spark, n_splits):
    n_states = 2000 * n_splits
    states = spark.range(n_states, numPartitions=n_splits).selectExpr(
        f"id div {n_states} AS key", f"id * {TICKS_PER_BLOCK} div 8 AS tick"
    )
    pairs = ordered.pair_consecutive_states(states, ["key"], [])
    rows_per_file = Counter(
        row[0] for row in pairs.select(F.input_file_name()).collect()
    )
    assert rows_per_file.total() == n_states - 1
    assert len(rows_per_file) > 2 * n_splits


def test_pairs_skip_duplicates_and_span_empty_blocks(spark, as_if_large):
    ticks = [
        None,
        -TICKS_PER_BLOCK,
        -1,
        0,
        TICKS_PER_BLOCK - 1,
        TICKS_PER_BLOCK,
        5 * TICKS_PER_BLOCK,
        9 * TICKS_PER_BLOCK,
        9 * TICKS_PER_BLOCK + 1,
    ]
    series = [(tick, None if n % 3 else n) for n, tick in enumerate(ticks)]
    series.append((ticks[-1], 99))
    rows = [(key, *state) for key in ("a", None) for state in series] * 2 + [
        ("alone", 0, 0)
    ] * 2
    states = spark.createDataFrame(rows[::-1], "key string, tick bigint, value int")
    pairs = ordered.pair_consecutive_states(states, ["key"], ["value"])
    assert pairs.columns == ["key", "earlier", "later"]
    expected = [(key, *a, *b) for key in ("a", None) for a, b in pairwise(series)]
    assert_same_rows(pairs.select("key", "earlier.*", "later.*"), expected)


@pytest.mark.parametrize("gap", [64, TICKS_PER_BLOCK])
def test_state_with_null_field_breaks_path_within_and_across_blocks(spark, gap):
    required_columns = ["is_alive", "is_warmup_period", "y", "round_start_time"]
    valid_states = [
        make_player_state(0, 0.0, last_place_name=""),
        make_player_state(gap, 3.0, last_place_name="Yard"),
        make_player_state(3 * gap, 10.0, last_place_name="Yard"),
        make_player_state(4 * gap, 15.0),
    ]
    rows = [
        row | {"steamid": player}
        for player, null_column in enumerate(required_columns)
        for row in [
            *valid_states,
            make_player_state(2 * gap, 100.0) | {null_column: None},
        ]
    ]
    seconds = gap / 64
    expected = [
        (player, 2, 8.0, 2 * seconds, 4 / seconds, 1)
        for player in range(len(required_columns))
    ]
    assert_same_rows(
        compute_movement_stats(frame(spark, "player_ticks", rows * 2)), expected
    )
