"""Extract bomb plants with their round, site, time and position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundcast.extraction.rounds import (
    join_events_to_rounds,
    get_played_rounds,
    build_round_spans,
)
from roundcast.extraction.state import get_min_round_clock, get_round_clock_readings
from roundcast.functions import game
from roundcast.operators.temporal import (
    MATCH_TICK_KEYS,
    as_of_candidates,
    as_of_join,
    filter_to_event_ticks,
)
from roundcast.sources.tables import Telemetry


def bomb_plants(telemetry: Telemetry) -> DataFrame:
    """Return in-round plants with their site letter, one row per plant and clock reading."""
    plants = telemetry.plants.select(
        *MATCH_TICK_KEYS, game.site_letter("user_last_place_name").alias("bomb_site")
    )
    clocks = filter_to_event_ticks(get_round_clock_readings(telemetry.ticks), plants)
    plant_time = F.col("round_time").try_cast("int").alias("bomb_plant_time")
    return (
        join_events_to_rounds(
            plants, build_round_spans(telemetry.starts, telemetry.ends), prefer="seq"
        )
        .join(clocks, MATCH_TICK_KEYS, "left")
        .select(*MATCH_TICK_KEYS, "bomb_site", "round", plant_time)
    )


def encode_plant_sites(plants: DataFrame) -> DataFrame:
    """Return each plant's tick and ``bomb_site`` code.

    The site is derived from the planter's location because the event's own ``site`` field is an
    entity ID that varies by map.
    """
    return plants.select(
        *MATCH_TICK_KEYS, game.site_code("user_last_place_name").alias("bomb_site")
    )


def locate_plants(plants: DataFrame, ticks: DataFrame) -> DataFrame:
    """As-of join each plant to the planter's last known position, with no lookback limit."""
    planter_keys = ["match_id", "user_steamid"]
    position_columns = ["state_tick", *game.AXES, "last_place_name"]
    positions = (
        ticks.filter(game.has_position())
        .withColumns({"user_steamid": F.col("steamid"), "state_tick": F.col("tick")})
        .select(*planter_keys, "tick", *position_columns)
    )
    candidates = as_of_candidates(plants, positions, planter_keys)
    plant_positions = as_of_join(
        plants.select(*planter_keys, "tick"), candidates, planter_keys
    )
    return plant_positions.select(*MATCH_TICK_KEYS, "user_steamid", *position_columns)


def get_bomb_state_at_kills(telemetry: Telemetry) -> DataFrame:
    """Return the point-in-time bomb state for each kill, avoiding leakage from later plants.

    Uses the round's latest plant as of the kill. Ties on the same tick go to the lower site code.
    """
    rounds = get_played_rounds(telemetry.starts, telemetry.ends).drop(
        "winner", "reason"
    )
    deaths = telemetry.deaths.filter(F.col("attacker_name").isNotNull())
    clocks = filter_to_event_ticks(
        get_min_round_clock(telemetry.ticks), deaths, telemetry.plants
    )
    sites = (
        encode_plant_sites(telemetry.plants)
        .groupBy(*MATCH_TICK_KEYS)
        .agg(F.min("bomb_site").alias("site"))
    )
    plants = join_events_to_rounds(
        sites.join(clocks, MATCH_TICK_KEYS, "left"), rounds
    ).select(
        *MATCH_TICK_KEYS,
        "round",
        "site",
        F.col("tick").alias("plant_tick"),
        F.col("clock").alias("plant_clock"),
    )
    passthrough_columns = [*MATCH_TICK_KEYS, "attacker_name", "user_name"]
    kills = join_events_to_rounds(deaths.select(*passthrough_columns), rounds)
    is_planted = F.col("plant_tick").isNotNull()
    return (
        as_of_join(kills, plants, ["match_id", "round"])
        .join(clocks, MATCH_TICK_KEYS, "left")
        .select(
            *passthrough_columns,
            "round",
            "plant_tick",
            F.coalesce("site", F.lit(game.NO_SITE)).alias("bomb_site"),
            game.flag(is_planted).alias("is_bomb_planted"),
            game.time_left(is_planted).alias("round_time_left"),
        )
    )
