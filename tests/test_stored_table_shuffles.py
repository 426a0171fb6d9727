"""Tests for the number of shuffles when writing to a stored table."""

import re

import pytest

from roundcast.sources import files
from roundcast.sources.revisions import MERGE_FAN_IN, RevisionTable
from roundcast.streaming.feeds import read_feed
from roundcast.streaming.matches import follow_alive_counts
from tests.compare import assert_same_rows
from tests.made_up import add_part_file


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan for each folder written to a stored table."""
    plans, original_writer = [], files.marked_writer

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_writer(df)

    monkeypatch.setattr(files, "marked_writer", capture_plan)
    return plans


@pytest.mark.parametrize("key", [["key"], []])
def test_merge_shuffles_once(spark, tmp_path, written_plans, key):
    schema = "key int, value int"
    table = RevisionTable(spark, str(tmp_path), key, schema)
    batches = [
        [(None, 0), (1, 0), (2, None), (2, None)],
        [],
        [(None, 2), (1, 2)],
        [(1, 3), (1, 3)],
    ]
    assert len(batches) == MERGE_FAN_IN
    for revision, rows in enumerate(batches):
        table.commit(spark.createDataFrame(rows, schema), revision)

    (merged_dir,) = tmp_path.glob("merged*")
    assert len(list(merged_dir.glob("*.parquet"))) == 1
    latest = [(None, 2), (1, 3), (1, 3), (2, None), (2, None)]
    assert_same_rows(
        table.read(), latest if key else [row for rows in batches for row in rows]
    )
    assert written_plans[-1].count("Exchange") == 1


def make_player_state(match_id, tick, steamid, **overrides):
    """Build a player state row, defaulting to a living T-side player outside warm-up."""
    defaults = {"is_warmup_period": False, "is_alive": True, "team_num": 2}
    return (
        {"match_id": match_id, "tick": tick, "steamid": steamid} | defaults | overrides
    )


def run_alive_counts_batch(spark, folder, *states):
    """Append a batch of player states and resume the alive-counts stream."""
    feed = read_feed(
        spark, add_part_file(folder, "player_ticks", list(states)), "player_ticks"
    )
    return follow_alive_counts(feed, f"{folder}/counts")


def test_new_and_stored_ticks_are_each_shuffled_once(
    spark, tmp_path, as_if_large, written_plans
):
    run_alive_counts_batch(
        spark, tmp_path, make_player_state(1, 0, 1), make_player_state(2, 0, 1)
    ).result()
    run_alive_counts_batch(
        spark, tmp_path, make_player_state(2, 0, 2), make_player_state(3, 0, 1)
    ).result()
    stream = run_alive_counts_batch(
        spark, tmp_path, make_player_state(1, 0, 2), make_player_state(3, 64, 1)
    )
    expected = [(1, 0, 2, 2, 0), (2, 0, 2, 2, 0), (3, 0, 1, 1, 0), (3, 64, 1, 1, 0)]
    assert_same_rows(stream.result(), expected)

    (changes,) = tmp_path.glob("counts/changes-0000000002-*")
    assert_same_rows(
        spark.read.parquet(str(changes)).select("match_id", "tick"), [(1, 0), (3, 64)]
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(match_id#\w+, tick", written_plans[-1]
            )
        )
        == 2
    )
    assert written_plans[-1].count("Exchange") == 2


def test_alive_counts_handle_edge_case_batches(spark, tmp_path, as_if_large):
    initial_rows = [
        make_player_state(1, 0, 1),
        make_player_state(1, 0, 2, is_alive=None),
        make_player_state(1, 0, 3, team_num=None),
        make_player_state(1, 0, None),
        make_player_state(2, None, 1),
        make_player_state(None, 0, 1),
    ]
    excluded_rows = [
        make_player_state(1, 0, 4, is_warmup_period=None),
        make_player_state(1, 64, 4, is_warmup_period=True),
    ]
    late_rows = [
        make_player_state(1, 0, 1),
        make_player_state(1, 0, 5, team_num=3),
        make_player_state(2, None, 1),
        make_player_state(None, 0, 1),
    ]
    for batch in (initial_rows * 2, excluded_rows, [], late_rows):
        counts = run_alive_counts_batch(spark, tmp_path, *batch).result()
    assert_same_rows(counts, [(1, 0, 4, 1, 1), (2, None, 1, 1, 0), (None, 0, 1, 1, 0)])
