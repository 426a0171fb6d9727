"""Build the feature table: one row per kill, with the game state at that tick and the round outcome."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundcast.extraction.plants import encode_plant_sites
from roundcast.extraction.rounds import (
    join_events_to_rounds,
    get_latest_starts,
    renumber_round_ends,
    build_round_spans,
)
from roundcast.extraction.state import (
    explode_alive_counts,
    explode_clock_readings,
    get_team_states_at_events,
)
from roundcast.functions import game
from roundcast.operators.stacking import stack
from roundcast.operators.temporal import MATCH_TICK_KEYS
from roundcast.sources.schemas import (
    KILL_FEATURES,
    MATCH_FEATURES,
    nan_to_null,
    require_columns,
)
from roundcast.sources.tables import Telemetry

_ROUND_KEYS = ["match_id", "round"]


@dataclass(frozen=True)
class FeatureOptions:
    """Options that affect the values in the feature table.

    By default, every kill in a round gets that round's bomb site, including kills before the
    plant. This leaks future data that is unavailable at inference time; set
    ``site_in_hindsight=False`` to prevent it. See `build_round_spans` for ``pair_by``.
    """

    round_seconds: int = game.ROUND_SECONDS
    bomb_seconds: int = game.BOMB_SECONDS
    site_in_hindsight: bool = True
    pair_by: str = "round"


DEFAULT_OPTIONS = FeatureOptions()


def get_finished_recordings(headers: DataFrame) -> DataFrame:
    """Return the headers of finished recordings, with ``demo_file`` and ``map`` added."""
    return headers.filter(game.is_recording()).select(
        "*", game.file_name().alias("demo_file"), F.col("map_name").alias("map")
    )


def _extract_kills(deaths: DataFrame) -> DataFrame:
    return deaths.filter(F.col("attacker_name").isNotNull()).withColumns(
        game.team_names()
    )


def _with_alive_counts(kills: DataFrame) -> DataFrame:
    """Add alive teammate counts. Subtract the attacker; the victim is already counted as dead."""
    return (
        kills.withColumn(
            "attacker_alive_count", explode_alive_counts("attacker_team_name")
        )
        .withColumn("attacker_alive_count", F.col("attacker_alive_count") - 1)
        .withColumn("user_alive_count", explode_alive_counts("user_team_name"))
    )


def kill_alive_counts(deaths: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return each kill, including warm-up, with both players' sides and alive teammate counts."""
    kills = _extract_kills(deaths)
    team_states = get_team_states_at_events(ticks, kills, with_clocks=False)
    return _with_alive_counts(kills.join(team_states, MATCH_TICK_KEYS, "left")).select(
        *MATCH_TICK_KEYS,
        "attacker_name",
        "user_name",
        "attacker_team_name",
        "user_team_name",
        game.flag(F.col("attacker_team_name") == "T").alias("is_t_attacker"),
        "attacker_alive_count",
        "user_alive_count",
    )


def kill_features(
    telemetry: Telemetry, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the feature table for all recordings, including ``match_id``, as a single lazy plan.

    Only kills within a round and after warm-up are included. If a recording is ambiguous (two
    winners or two plants in a round, or two clock readings at a tick), a kill produces one row per
    distinct set of feature values. Rows are deduplicated within each match.
    """
    spans = build_round_spans(telemetry.starts, telemetry.ends, options.pair_by).drop(
        "winner", "reason"
    )
    kills = _extract_kills(telemetry.deaths)
    team_states = get_team_states_at_events(telemetry.ticks, kills, telemetry.plants)

    def join_round_and_team_state(events: DataFrame) -> DataFrame:
        return join_events_to_rounds(events, spans, prefer="seq").join(
            team_states, MATCH_TICK_KEYS, "left"
        )

    plants = join_round_and_team_state(encode_plant_sites(telemetry.plants)).select(
        *_ROUND_KEYS,
        "bomb_site",
        F.col("tick").alias("plant_tick"),
        explode_clock_readings().alias("plant_clock"),
    )
    outcomes = renumber_round_ends(telemetry.ends).select(
        *_ROUND_KEYS, game.t_won().alias("t_won_round")
    )
    round_attributes = outcomes.distinct().join(plants.distinct(), _ROUND_KEYS, "left")

    first_rounds = get_latest_starts(telemetry.starts).filter(F.col("round") == 1)
    match_attributes = (
        get_finished_recordings(telemetry.headers)
        .join(first_rounds, "match_id")
        .select(
            "match_id",
            "demo_file",
            "map",
            F.col("start_tick").alias("first_round_tick"),
        )
    )

    is_planted = F.col("plant_tick") <= F.col("tick")
    site = (
        F.col("bomb_site")
        if options.site_in_hindsight
        else F.when(is_planted, F.col("bomb_site"))
    )
    bomb_state = {
        "bomb_site": F.coalesce(site, F.lit(game.NO_SITE)),
        "is_bomb_planted": game.flag(is_planted),
        "round_time_left": game.time_left(
            is_planted,
            round_seconds=options.round_seconds,
            bomb_seconds=options.bomb_seconds,
        ),
    }
    return (
        _with_alive_counts(join_round_and_team_state(kills))
        .withColumn("clock", explode_clock_readings())
        .join(round_attributes, _ROUND_KEYS)
        .withColumns(bomb_state)
        .join(match_attributes, "match_id")
        .filter(F.col("tick") > F.col("first_round_tick"))
        .select(*MATCH_FEATURES)
        .distinct()
    )


def match_dataset(
    telemetry: Telemetry, options: FeatureOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the 21-column training dataset. Rows are not deduplicated across matches."""
    return kill_features(telemetry, options).drop("match_id")


def union_batches(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union feature tables, tagging each row with its ``batch`` name.

    Columns are matched by name. A batch with a mismatched schema is rejected, since Spark would
    silently cast it. Row IDs are dropped because they are only unique within an export.
    """
    tagged_batches = []
    for name, batch in batches.items():
        features = batch.drop("row_id")
        require_columns(features, KILL_FEATURES, f"feature batch {name!r}", exact=True)
        tagged_batches.append(
            nan_to_null(features).select(F.lit(name).alias("batch"), *KILL_FEATURES)
        )
    return stack(tagged_batches)
