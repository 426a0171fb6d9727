"""Tests for feature extraction against a hand-computed match, and for incremental loads."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roundcast.extraction import incremental, kills, participants, rounds, state
from roundcast.extraction.incremental import FeatureStore
from roundcast.extraction.kills import FeatureOptions
from roundcast.sources.tables import Telemetry
from tests.compare import assert_same_rows
from tests.made_up import frame, make_example_match, write_tables

STATE_COLUMNS = ["tick", "bomb_site", "is_bomb_planted", "round_time_left"]


def extract(spark, folder, options=kills.DEFAULT_OPTIONS, **overrides):
    telemetry = Telemetry.read(
        spark, write_tables(folder, **make_example_match() | overrides)
    )
    return kills.match_dataset(telemetry, options)


def test_features_match_hand_computed_values(spark, tmp_path):
    features = extract(spark, tmp_path)
    team_columns = [
        "attacker_alive_count",
        "user_alive_count",
        "attacker_team_name",
        "user_team_name",
    ]
    assert_same_rows(
        features.select(*STATE_COLUMNS, "round", *team_columns, "t_won_round"),
        [
            (225, 2, 0, 103.0, 1, 1, 2, "T", "CT", 1),
            (1100, 2, 1, 40.0, 1, 1, 1, "CT", "T", 1),
            (1500, 2, 1, 0.0, 1, 0, 1, "T", "CT", 1),
            (2135, 0, 0, 101.0, 2, 0, 1, "T", "T", 0),
            (3180, 0, 0, -3.0, 2, -1, 0, "T", "T", 0),
        ],
    )
    assert features.select("demo_file", "map").distinct().collect() == [
        ("final.dem", "de_test")
    ]


def test_custom_timers_without_bomb_site_lookahead(spark, tmp_path):
    options = FeatureOptions(
        round_seconds=100, bomb_seconds=45, site_in_hindsight=False
    )
    first_round = (
        extract(spark, tmp_path, options).filter("round = 1").select(*STATE_COLUMNS)
    )
    assert_same_rows(
        first_round, [(225, 0, 0, 88.0), (1100, 2, 1, 45.0), (1500, 2, 1, 5.0)]
    )


def test_keeps_kills_when_plants_and_player_states_are_missing(spark, tmp_path):
    features = extract(spark, tmp_path, bomb_planted=[], player_ticks=[])
    assert_same_rows(
        features.select(*STATE_COLUMNS, "user_alive_count"),
        [(tick, 0, 0, None, None) for tick in (225, 1100, 1500, 2135, 3180)],
    )


def test_pairing_by_seq_shifts_rounds_when_dummy_round_end_is_missing(spark):
    match = make_example_match()
    starts = frame(spark, "round_start", match["round_start"])
    ends = frame(spark, "round_end", match["round_end"][1:]).withColumn(
        "seq", F.col("seq") - 1
    )

    def get_start_ticks(pair_by):
        spans = rounds.build_round_spans(starts, ends, pair_by)
        return dict(spans.select("round", "start_tick").collect())

    assert get_start_ticks("round") == {1: 100, 2: 2000}
    assert get_start_ticks("seq") == {1: None, 2: 100}


def test_clock_rounds_half_to_even_after_deduplication(spark):
    base_row = {
        "match_id": 1,
        "tick": 1,
        "round_start_time": 0.0,
        "is_warmup_period": False,
    }
    readings = [
        base_row | {"game_time": time} for time in (12.1, 12.2, 12.2, 12.5, 13.5, -0.2)
    ]
    clock = state.get_round_clock_readings(frame(spark, "player_ticks", readings))
    assert sorted(str(row.round_time) for row in clock.collect()) == [
        "0.0",
        *["12.0"] * 3,
        "14.0",
    ]


def test_finds_teammates_by_exact_player_name(spark):
    players = [("ann", 2), ("bo", 3), (None, 2), ("ann", 3)]
    rows = [
        {"match_id": 1, "seq": seq, "name": name, "team_number": team}
        for seq, (name, team) in enumerate(players)
    ]
    rosters = frame(spark, "player_info", rows)
    teammates = participants.get_teammates(rosters, "ann").select(
        "seq", "teammate_name"
    )
    assert_same_rows(teammates, [(0, "ann"), (2, None)])
    assert participants.get_teammates(rosters, "Ann").isEmpty()


def test_any_event_table_can_be_enriched(spark):
    tick_key = {"match_id": 1, "tick": 5}
    plants = frame(
        spark,
        "bomb_planted",
        [tick_key | {"user_steamid": steamid} for steamid in (7, 8, None)],
    )
    ticks = frame(spark, "player_ticks", [tick_key | {"steamid": 7, "x": 1.5}] * 2)
    enriched = participants.enrich_events(plants, ticks, ["user"], ["x"])
    assert_same_rows(
        enriched.select("user_steamid", "user_x"), [(7, 1.5), (8, None), (None, None)]
    )
    with pytest.raises(ValueError, match="user_x"):
        participants.enrich_events(enriched, ticks, ["user"], ["x"])


def test_unions_batches_by_column_name_and_rejects_schema_mismatches(spark):
    batch = frame(spark, "processed_kills", [{"tick": 5, "round": 2}])
    unioned = kills.union_batches({"a": batch, "b": batch.select(batch.columns[::-1])})
    assert_same_rows(
        unioned.select("batch", "tick", "round"), [("a", 5, 2), ("b", 5, 2)]
    )
    for invalid_batch, expected_error in [
        (batch.drop("map"), "map is missing"),
        (batch.withColumn("tick", F.lit(5)), "tick is int"),
        (batch.withColumn("extra", F.lit(5)), "extra is unexpected"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            kills.union_batches({"a": batch, "b": invalid_batch})


@pytest.fixture
def uploads(spark, tmp_path):
    """Return telemetry for two recordings and their April re-uploads, one with no deaths."""
    folder = tmp_path / "in"
    write_tables(
        folder, **make_example_match(1, "x.dem", arrived_at=datetime(2025, 3, 5))
    )
    write_tables(
        folder, **make_example_match(2, "y.dem", arrived_at=datetime(2025, 3, 6))
    )
    write_tables(
        folder, **make_example_match(3, "new/x.dem", arrived_at=datetime(2025, 4, 1))
    )
    match_without_deaths = make_example_match(
        4, "y.dem", arrived_at=datetime(2025, 4, 2)
    ) | {"player_death": []}
    return Telemetry.read(spark, write_tables(folder, **match_without_deaths))


def test_store_resumes_after_interruption(spark, tmp_path, uploads, monkeypatch):
    attempted_batches = []

    def fail_on_second_batch(telemetry, options):
        attempted_batches.append(
            sorted(row.match_id for row in telemetry.headers.collect())
        )
        if len(attempted_batches) == 2:
            raise InterruptedError
        return kills.kill_features(telemetry, options)

    monkeypatch.setattr(incremental, "kill_features", fail_on_second_batch)
    store = FeatureStore(spark, f"{tmp_path}/store")
    with pytest.raises(InterruptedError):
        store.catch_up(uploads)
    assert store.read().count() == 10
    assert store.catch_up(uploads) == ["2025-04"]
    assert store.catch_up(uploads) == []
    assert attempted_batches == [[1, 2], [3, 4], [3, 4]]
    assert store.read().groupBy("match_id").count().collect() == [(3, 5)]


def test_store_is_idempotent_and_handles_out_of_order_batches(spark, tmp_path, uploads):
    store = FeatureStore(spark, f"{tmp_path}/store")
    assert store.apply_batch("late", uploads.headers.filter("match_id > 2"), uploads)
    assert store.apply_batch("early", uploads.headers.filter("match_id < 4"), uploads)
    assert not store.apply_batch("all", uploads.headers, uploads)
    assert store.read().groupBy("match_id").count().collect() == [(3, 5)]
