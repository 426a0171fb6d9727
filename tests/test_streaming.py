"""Tests for stream restarts and late-arriving data."""

import pytest

from roundcast.extraction.kills import kill_features
from roundcast.learning.parameters import TreeParameters
from roundcast.learning.model import WinModel
from roundcast.plans.sql import load_statement
from roundcast.sources.tables import Telemetry, read_kills
from roundcast.streaming import matches, models
from roundcast.streaming.feeds import read_feed, replay_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.made_up import (
    add_part_file,
    make_kill,
    generate_messy_tables,
    make_example_match,
    write_tables,
)


def delete_last_commit(table_dir):
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    commits_dir = table_dir / "_stream" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


@pytest.mark.parametrize(
    ("follow", "names", "query"),
    [
        (matches.follow_alive_counts, ["player_ticks"], "stream_alive_counts"),
        (matches.follow_rounds, ["round_start", "round_end"], "stream_round_intervals"),
        (matches.follow_player_totals, ["player_death"], "stream_player_totals"),
        (matches.follow_fights, ["player_death"], "stream_fights"),
        (models.follow_model_health, ["prediction_log"], "stream_model_monitor"),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, follow, names, query
):
    rows = generate_messy_tables(seed=2)
    folder = write_tables(tmp_path / "in")
    table_dir = tmp_path / "table"
    for half in (0, 1):
        paths = {
            name: add_part_file(folder, name, rows[name][half::2]) for name in names
        }
        feeds = [read_feed(spark, path, name) for name, path in paths.items()]
        result = follow(*feeds, str(table_dir)).result()
        delete_last_commit(table_dir)
    assert_matches_sql(result, load_statement(query), folder)


def test_late_death_event_merges_two_fights(spark, tmp_path):
    def run_batch(*ticks):
        path = add_part_file(
            tmp_path, "player_death", [make_kill(1, tick, 1, 2) for tick in ticks]
        )
        stream = matches.follow_fights(
            read_feed(spark, path, "player_death"), f"{tmp_path}/fights"
        )
        return sorted(
            stream.result().select("start_tick", "end_tick", "deaths").collect()
        )

    assert run_batch(0, 320, 960, 1281) == [(0, 320, 2), (960, 960, 1), (1281, 1281, 1)]
    assert run_batch(640, 320) == [(0, 960, 4), (1281, 1281, 1)]


def test_running_feature_stream_reads_newly_arrived_telemetry(spark, tmp_path):
    folder = write_tables(tmp_path / "in", **make_example_match(1))
    headers = read_feed(spark, f"{folder}/demo_headers.parquet", "demo_headers")
    stream = matches.follow_features(
        headers,
        lambda: Telemetry.read(spark, folder),
        f"{tmp_path}/table",
        "100 milliseconds",
    )
    try:
        stream.query.processAllAvailable()
        for name, rows in reversed(make_example_match(2).items()):
            add_part_file(folder, name, rows)
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert stream.table.read().count() == 10
    assert_same_rows(
        stream.table.read(), kill_features(Telemetry.read(spark, folder)).collect()
    )


def test_replayed_batch_does_not_duplicate_features(spark, tmp_path):
    folder = write_tables(tmp_path / "in", **make_example_match())
    table_dir = tmp_path / "table"
    headers = read_feed(spark, f"{folder}/demo_headers.parquet", "demo_headers")
    for _ in range(2):
        stream = matches.follow_features(
            headers, lambda: Telemetry.read(spark, folder), str(table_dir)
        )
        assert stream.result().count() == 5
        delete_last_commit(table_dir)


def test_streaming_scores_match_batch_scores(
    spark, messy_folder, tmp_path, as_if_large
):
    kills = read_kills(spark, messy_folder)
    model = WinModel.fit(kills, TreeParameters(n_estimators=3))
    feed = replay_table(spark, messy_folder, "processed_kills")
    stream = models.follow_win_probability(feed, model, str(tmp_path))
    scores = (
        model.score(kills)
        .toPandas()
        .sort_values(["tick", "row_id"], na_position="first")
    )
    expected = scores.groupby(["demo_file", "round"]).agg(
        {"row_id": ["count", "last"], "probability": ["last", "min", "max"]}
    )
    assert_same_rows(stream.result(), expected.reset_index().itertuples(index=False))
    assert stream.table.last_revision() == 2


def test_alive_counts_accept_arbitrarily_late_rows_without_state_store(spark, tmp_path):
    def run_batch(*states):
        defaults = {
            "match_id": 1,
            "is_warmup_period": False,
            "is_alive": True,
            "team_num": 2,
        }
        rows = [
            defaults | {"tick": tick, "steamid": steamid} for tick, steamid in states
        ]
        feed = read_feed(
            spark, add_part_file(tmp_path, "player_ticks", rows), "player_ticks"
        )
        stream = matches.follow_alive_counts(feed, f"{tmp_path}/counts")
        return dict(stream.result().select("tick", "t_alive").collect())

    assert run_batch((0, 1), (10**9, 1)) == {0: 1, 10**9: 1}
    assert run_batch((0, 1), (0, 2)) == {0: 2, 10**9: 1}
    assert not (tmp_path / "counts" / "_stream" / "state").exists()
