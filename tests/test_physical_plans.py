"""Physical plan tests focused on scan counts and pruning for player_ticks, the only huge table."""

import re

import pytest
from pyspark.sql import functions as F

from roundcast.analytics.combat import death_isolation
from roundcast.extraction.kills import match_dataset
from roundcast.extraction.state import compute_side_strength, get_team_states_at_events
from roundcast.learning.encoding import CodeTables
from roundcast.operators import lookup
from roundcast.plans import named_queries
from roundcast.plans.sql import load_statement
from roundcast.sources.tables import Telemetry, read_kills
from roundcast.streaming.feeds import replay_table
from tests.compare import assert_matches_sql


def get_final_plan(df):
    """Run the query and return its final physical plan, including any reuse applied by AQE."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_player_tick_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "player_ticks" in line
    ]


@pytest.mark.parametrize(
    ("name", "n_columns"),
    [
        ("match_dataset", 7),
        ("bomb_plants", 5),
        ("kill_alive_counts", 4),
        ("kill_bomb_state_as_of", 5),
        ("enrich_deaths", 6),
        ("enrich_plants_last_known", 7),
        ("clutch_situations", 5),
        ("post_plant_outcomes", 5),
        ("place_control_win_rate", 6),
        ("player_round_wins", 5),
        ("death_isolation", 8),
    ],
)
def test_states_are_scanned_once_with_column_pruning(
    spark, tiny_folder, as_if_large, name, n_columns
):
    plan = get_final_plan(named_queries()[name](spark, tiny_folder))
    (scan,) = find_player_tick_scans(plan)
    assert re.search(r"ReadSchema: struct<(.*)>", scan).group(1).count(":") == n_columns
    assert "Python" not in plan and "SinglePartition" not in plan


def test_batch_match_id_filter_is_pushed_down(spark, tiny_folder):
    telemetry = Telemetry.read(spark, tiny_folder)
    (scan,) = find_player_tick_scans(
        get_final_plan(match_dataset(telemetry.of_matches(telemetry.headers)))
    )
    assert "In(match_id" in scan.split("PushedFilters")[1]


def test_bucketed_states_are_not_shuffled(spark, tiny_folder, as_if_large):
    Telemetry.read(spark, tiny_folder).append_to_catalog("default", n_buckets=4)
    telemetry = Telemetry.from_catalog(spark, "default")
    assert "Exchange" not in get_final_plan(compute_side_strength(telemetry.ticks))
    assert "Exchange" not in get_final_plan(
        death_isolation(telemetry.deaths, telemetry.ticks)
    )
    assert_matches_sql(
        match_dataset(telemetry), load_statement("match_dataset"), tiny_folder
    )


def test_join_shuffles_states_and_events_once_each(spark, tiny_folder, as_if_large):
    telemetry = Telemetry.read(spark, tiny_folder)
    assert (
        get_final_plan(
            get_team_states_at_events(telemetry.ticks, telemetry.deaths)
        ).count("Exchange")
        == 2
    )


def test_probability_filter_is_pushed_down(spark, tiny_folder):
    plan = get_final_plan(named_queries()["evaluate_predictions"](spark, tiny_folder))
    assert (
        "GreaterThanOrEqual(probability,0.0)" in plan
        and "rangepartitioning" not in plan
    )


@pytest.mark.parametrize("is_stream", [False, True])
def test_small_code_tables_are_broadcast_and_large_table_is_salted(
    spark, tiny_folder, monkeypatch, is_stream
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 5000)
    kills = read_kills(spark, tiny_folder)
    code_tables = CodeTables.fit(kills.withColumn("weapon", F.col("row_id")))
    df = replay_table(spark, tiny_folder, "processed_kills") if is_stream else kills
    plan = code_tables.with_codes(df)._jdf.queryExecution().analyzed().toString()
    lookup_joins = re.findall(r"Join LeftOuter, \(+_key_[0-9a-f]+#.*", plan)
    assert sorted("_salt" in join for join in lookup_joins) == [
        False,
        False,
        False,
        True,
    ]
