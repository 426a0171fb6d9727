"""Aggregate player states into per-tick game state.

Player states are by far the largest table. They are always aggregated before joining, so only one
or two rows per tick are shuffled instead of one per player.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundcast.functions.game import (
    CT_TEAM,
    T_TEAM,
    TEAMS,
    elapsed_seconds,
    flag,
    is_live,
    side_name,
    round_to_seconds,
)
from roundcast.operators.temporal import MATCH_TICK_KEYS, filter_to_event_ticks


def get_round_clock_readings(ticks: DataFrame) -> DataFrame:
    """Return ``round_time``, the seconds since round start, for each tick outside warm-up.

    Players can report different times. Each distinct reading produces a row, even if two readings
    round to the same second.
    """
    readings = (
        ticks.filter(is_live())
        .select(*MATCH_TICK_KEYS, elapsed_seconds().alias("elapsed"))
        .distinct()
    )
    return readings.select(
        *MATCH_TICK_KEYS, round_to_seconds(F.col("elapsed")).alias("round_time")
    )


def get_min_round_clock(ticks: DataFrame) -> DataFrame:
    """Return the minimum ``clock`` reading across players for each tick outside warm-up."""
    clock = round_to_seconds(F.min(elapsed_seconds()))
    return ticks.filter(is_live()).groupBy(*MATCH_TICK_KEYS).agg(clock.alias("clock"))


def count_alive_players(ticks: DataFrame) -> DataFrame:
    """Count alive player rows per tick and team, including warm-up and spectators."""
    return (
        ticks.filter(F.col("team_num").isNotNull())
        .groupBy(*MATCH_TICK_KEYS, "team_num")
        .agg(F.count_if("is_alive").alias("alive_count"))
        .select(
            *MATCH_TICK_KEYS,
            "team_num",
            side_name("team_num").alias("team_name"),
            "alive_count"
        )
    )


def living_players(team: int) -> Column:
    """Collect the distinct IDs of a team's alive players, for use when grouping by match and tick.

    The set size is bounded by the game server's capacity, and duplicates drop before the shuffle.
    """
    return F.collect_set(
        F.when(F.col("is_alive") & (F.col("team_num") == team), F.col("steamid"))
    )


def compute_side_strength(ticks: DataFrame) -> DataFrame:
    """Aggregate to one row per recorded tick, counting duplicate player states once.

    ``t_alive`` and ``ct_alive`` count the alive players, and ``t_player`` and ``ct_player`` hold
    the lowest ID among them. ``clock`` is computed as in `get_min_round_clock`.
    """
    t_players = living_players(T_TEAM)
    ct_players = living_players(CT_TEAM)
    return ticks.groupBy(*MATCH_TICK_KEYS).agg(
        F.size(t_players).cast("bigint").alias("t_alive"),
        F.size(ct_players).cast("bigint").alias("ct_alive"),
        F.array_min(t_players).alias("t_player"),
        F.array_min(ct_players).alias("ct_player"),
        round_to_seconds(F.min(F.when(is_live(), elapsed_seconds()))).alias("clock"),
    )


def get_team_states_at_events(
    ticks: DataFrame, *events: DataFrame, with_clocks: bool = True
) -> DataFrame:
    """Return a ``teams`` struct of per-team alive row counts and clock readings at each event tick.

    Packing both into one column lets all consumers share one scan of the player states and one
    shuffle of a row per tick. Unpack it with `explode_clock_readings` and `explode_alive_counts`.
    """
    team = F.col("team_num")
    alive = flag(F.col("is_alive")).cast("bigint").alias("alive")
    # Wrap in a struct to distinguish a null time during live play from having no reading.
    clock = F.struct(round_to_seconds(elapsed_seconds()).alias("clock"))
    team_state = F.struct(
        F.collect_set(F.when(is_live() & with_clocks, clock)).alias("readings"),
        F.sum(F.when(team == T_TEAM, alive)).alias("t_alive"),
        F.sum(F.when(team == CT_TEAM, alive)).alias("ct_alive"),
        F.collect_list(F.when(~team.isin(*TEAMS), F.struct(team, alive))).alias(
            "onlookers"
        ),
    )
    # The identity lambda blocks Catalyst's field pruning, which would cause one scan per consumer.
    unpruned_state = F.transform(F.array(team_state), lambda x: x)[0]
    return filter_to_event_ticks(
        ticks.groupBy(*MATCH_TICK_KEYS).agg(unpruned_state.alias("teams")), *events
    )


def explode_clock_readings() -> Column:
    """Explode ``teams`` into one row per distinct clock reading, or a single null if it has none."""
    return F.explode_outer("teams.readings.clock")


def explode_alive_counts(side_col: str) -> Column:
    """Explode ``teams`` into one alive count per team on the given side, or a single null if none.

    A player with no side matches every spectator team.
    """
    spectators = F.col("teams.onlookers")

    def count_alive(team: Column) -> Column:
        alive_members = F.filter(
            spectators, lambda row: (row["team_num"] == team) & (row["alive"] == 1)
        )
        return F.size(alive_members).cast("bigint")

    return F.explode_outer(
        F.when(F.col(side_col) == "T", F.array("teams.t_alive"))
        .when(F.col(side_col) == "CT", F.array("teams.ct_alive"))
        .otherwise(F.transform(F.array_distinct(spectators["team_num"]), count_alive))
    )
