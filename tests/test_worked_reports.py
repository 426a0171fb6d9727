"""Check reports against hand-calculated results on a small synthetic dataset."""

import math
from datetime import datetime

import pytest

from roundcast.learning.drift import compute_feature_drift
from roundcast.plans import named_queries
from tests.compare import assert_same_rows
from tests.made_up import make_kill, frame, write_tables

T, CT = 2, 3


def records(columns, *rows, **defaults):
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_ct_duel(*kill_args):
    return make_kill(*kill_args) | {
        "attacker_pending_team_num": CT,
        "user_pending_team_num": T,
    }


# Players 1 and 2 play against 3 and 4. Match 1 has rounds (0, 640], (640, 1280], (1280, 1920] and
# a fourth with no winner; the teams swap sides for round 2. Match 2 has one round and a null map.
TELEMETRY = {
    "demo_headers": records(
        "match_id map_name",
        (1, "m"),
        (2, None),
        path="a.dem",
        recorded_at=datetime(2025, 3, 1),
    ),
    "player_info": records(
        "seq steamid name team_number",
        *[
            (0, 1, "b", T),
            (1, 2, None, T),
            (2, 3, "c", CT),
            (3, 4, "d", CT),
            (4, 1, "a", CT),
        ],
        match_id=1,
    ),
    "round_start": records(
        "match_id round tick",
        (1, 1, 0),
        (1, 2, 640),
        (1, 3, 1280),
        (1, 4, 1920),
        (2, 1, 0),
    ),
    "round_end": records(
        "match_id seq round tick winner",
        *[(1, 0, 2, 640, "T"), (1, 1, 3, 1280, "T"), (1, 2, 3, 1290, "CT")],
        *[(1, 3, 4, 1920, "CT"), (1, 4, 5, 2560, None), (2, 0, 2, 640, "CT")],
    ),
    "bomb_planted": records(
        "tick user_last_place_name",
        *[(128, "BombsiteB"), (128, "BombsiteA"), (1600, "bombsitea")],
        match_id=1,
    ),
    "player_death": [
        *[make_kill(1, 128, 1, 3)] * 2,
        make_ct_duel(1, 448, 4, 1),
        make_kill(1, 769, 2, 4),
        make_kill(1, 800, 2, 2) | {"user_pending_team_num": T},
        make_kill(2, 64, 1, 3),
        make_ct_duel(2, 64, 4, 2),
    ],
    "player_ticks": records(
        "tick game_time steamid team_num is_alive x last_place_name",
        *[(128, 2.5, 1, T, True, 0.0, "A")] * 2,
        (128, 9.0, 2, T, True, 0.0, "A"),
        (128, None, 3, CT, False, 100.0, "B"),
        (128, None, 4, CT, True, 600.0, ""),
        (640, 10.0, 1, T, False, 0.0, "A"),
        (640, 10.0, 2, T, True, 16.0, "B"),
        (640, 10.0, 4, CT, True, math.nan, None),
        (1280, 20.0, 2, CT, True, 56.0, "B"),
        match_id=1,
        round_start_time=0.0,
        is_warmup_period=False,
        y=0.0,
        z=0.0,
    ),
}

KILLS = records(
    "row_id attacker_team_name user_team_name weapon user_x round_time_left t_won_round",
    (1, "T", "CT", "ak", -1.0, -3.0, 1),
    (2, "T", "CT", "ak", 11.0, None, 0),
    (3, "T", "CT", None, math.nan, math.nan, 1),
    (4, "CT", "T", "ak", 256.0, 10.0, 0),
    (5, None, "CT", "ak", 0.0, 10.0, 1),
    **dict.fromkeys(
        ["attacker_x", "attacker_y", "attacker_z", "user_y", "user_z"], 0.0
    ),
    attacker_alive_count=1,
    user_alive_count=4,
    is_bomb_planted=0,
)

PREDICTIONS = records(
    "prediction_id model_name round tick attacker_team_name probability label",
    *[(1, "a", 1, 10, "T", 0.75, 1)] * 2,
    (2, "a", 1, 10, "CT", 0.5, 1),
    (3, "a", 2, 20, "T", 0.5, 0),
    (4, "a", 2, 30, "T", 0.25, None),
    (5, "a", 2, 40, "T", math.nan, 0),
    (6, "b", 1, 10, "CT", 1.0, 1),
    (7, "b", 2, 20, "T", -1.0, 0),
    demo_file="f",
    attacker_name="x",
)

EXPECTED_REPORT_ROWS = {
    "round_summary": [
        (1, 1, 0, 640, "T", None, 10.0, 2, 128, 128, 1, 0, 1),
        (1, 2, 640, 1280, "T", None, 10.0, 2, 769, None, 2, 0, 2),
        (1, 3, 1280, 1920, "CT", None, 10.0, 0, None, 1600, 2, 1, 1),
        (1, 4, 1920, 2560, None, None, 10.0, 0, None, None, 2, 1, 0),
        (2, 1, 0, 640, "CT", None, 10.0, 2, 64, None, 0, 1, 1),
    ],
    "match_results": [(1, 3, 1, 1, 1, None), (2, 1, 0, 0, 1, None)],
    "round_state_timeline": [
        (1, 128, 1, 2, 1, 1, 40.0, 1),
        (1, 640, 1, 1, 1, 1, 32.0, 1),
        (1, 1280, 2, 0, 1, 0, 95.0, 1),
    ],
    "clutch_situations": [
        (1, 1, "CT", 128, 4, 2, 1, False),
        (1, 1, "T", 640, 2, 1, 0, True),
    ],
    "map_side_balance": [
        ("map_pistol", "m", 1, 1, 1, 1.0),
        ("map_pistol", "m", 0, 2, 1, 0.5),
        ("map_pistol", None, 1, 1, 0, 0.0),
        ("map", "m", None, 3, 2, 2 / 3),
        ("map", None, None, 1, 0, 0.0),
        ("all", None, None, 4, 2, 0.5),
    ],
    "pistol_round_conversion": [("m", 1, "T", 1, 1, 0, 1.0)],
    "opening_kill_impact": [("m", "T", 2, 2, 1.0, 128.5 / 64)],
    "post_plant_outcomes": [
        ("m", 1, 1, 1, 1, 1.0, 8.0),
        ("m", 0, None, 1, 0, 0.0, 5.0),
    ],
    "place_control_win_rate": [
        ("m", "A", "T", 2, 2, 1, 1, 1.0),
        ("m", "B", "T", 1, 1, 1, 1, 1.0),
        ("m", "B", "CT", 1, 1, 1, 0, 0.0),
    ],
    "player_career_stats": [
        (1, "a", 2, 2, 1, 0, 0, 1, 2.0),
        (2, None, 2, 1, 2, 0, 1, 1, 0.5),
        (3, "c", 2, 0, 2, 0, 0, 0, 0.0),
        (4, "d", 2, 2, 1, 0, 0, 1, 2.0),
    ],
    "player_round_wins": [
        (1, "T", 1, 1, 0, 1.0),
        (2, "T", 1, 1, 1, 1.0),
        (2, "CT", 1, 0, 1, 0.0),
        (4, "CT", 1, 0, 1, 0.0),
    ],
    "player_recent_form": [
        (1, 1, 1, 1, 1, 0, 0, None),
        (1, 2, 2, 1, 0, 1, 1, 0.5),
        (2, 1, 1, 1, 0, 0, 0, None),
        (2, 2, 2, 0, 1, 1, 0, 1.0),
        (3, 1, 1, 0, 1, 0, 0, None),
        (3, 2, 2, 0, 1, 0, 1, 0.0),
        (4, 1, 1, 1, 1, 0, 0, None),
        (4, 2, 2, 1, 0, 1, 1, 0.5),
    ],
    "player_movement": [(2, 2, 56.0, 18.0, 3.0, 1)],
    "trade_kills": [(1, 128, 1, 3, 448, 4, 5.0)],
    "death_isolation": [(1, 128, 3, 1, 1, 4, 500.0)],
    "weapon_stats": [
        ("T", "ak", 2, 2 / 3, 0.5, 6.0, 10.0),
        ("T", None, 1, 1 / 3, 1.0, None, None),
        ("CT", "ak", 1, 1.0, 1.0, 256.0, 256.0),
    ],
    "kill_heatmap": [
        (None, "CT", -1, 0, 1, 1 / 3, 1.0),
        (None, "CT", 0, 0, 2, 2 / 3, 0.5),
        (None, "T", 1, 0, 1, 1.0, 0.0),
    ],
    "win_rate_by_state": [
        (2, 4, 0, -10, 1, 1, 1.0),
        (2, 4, 0, None, 2, 1, 0.5),
        (4, 2, 0, 10, 1, 0, 0.0),
    ],
    "win_probability_added": [
        ("a", "x", 4, 0.5, 0.25, 0.25),
        ("b", "x", 1, 0.0, 0.5, -0.5),
    ],
    "biggest_comebacks": [
        ("a", None, 1, "f", 1, 10, 1, 0.5),
        ("a", None, 2, "f", 2, 20, 0, 0.5),
        ("b", None, 1, "f", 1, 10, 1, 1.0),
    ],
    "roc_curve": [
        ("a", 0.75, 1, 0, 0.5, 0.0, 1.0),
        ("a", 0.5, 2, 1, 1.0, 1.0, 2 / 3),
        ("b", 1.0, 1, 0, 1.0, None, 1.0),
    ],
    "calibration_bins": [
        ("a", 5, 2, 0.5, 0.5, 0.25),
        ("a", 7, 1, 0.75, 1.0, 0.0625),
        ("b", 9, 1, 1.0, 1.0, 0.0),
    ],
    "model_head_to_head": [("a", "b", 1, 0, 0, 1, 0, 0.25, 0.0)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = TELEMETRY | {"processed_kills": KILLS, "prediction_log": PREDICTIONS}
    return write_tables(tmp_path_factory.mktemp("worked"), **tables)


@pytest.mark.parametrize("name", EXPECTED_REPORT_ROWS)
def test_report_matches_expected_rows(spark, folder, name):
    assert_same_rows(named_queries()[name](spark, folder), EXPECTED_REPORT_ROWS[name])


def test_drift_counts_missing_and_unseen_values(spark):
    new_kills = records(
        "weapon user_y", ("ak", 511.0), (None, 512.0), (None, -1.0), ("bow", 0.0)
    )
    drift = compute_feature_drift(
        *(frame(spark, "processed_kills", rows) for rows in (KILLS, new_kills))
    )
    assert_same_rows(
        drift.filter("feature IN ('weapon', 'user_y', 'map')"),
        [
            ("weapon", 5, 4, 0.55, 0.25),
            ("user_y", 5, 4, 0.5, 0.5),
            ("map", 5, 4, 0.0, 0.0),
        ],
    )
