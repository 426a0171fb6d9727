"""Round statistics per map.

The data is skewed: one map accounts for a large share of all matches. ``map`` is therefore only
used as a grouping key with partial aggregation, never as a join or window key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundcast.extraction.plants import encode_plant_sites
from roundcast.extraction.rounds import (
    join_events_to_rounds,
    is_decided,
    get_played_rounds,
)
from roundcast.extraction.state import compute_side_strength
from roundcast.functions import game
from roundcast.operators.ordered import tick_block
from roundcast.operators.temporal import MATCH_TICK_KEYS, filter_to_event_ticks
from roundcast.sources.tables import Telemetry

# 2**14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def _with_map(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Add the header's raw map name as ``map``, or null if the match has no header."""
    return df.join(
        headers.select("match_id", F.col("map_name").alias("map")), "match_id", "left"
    )


def _win_rate_aggregates(won: Column, wins_alias: str, rate_alias: str) -> list[Column]:
    """Return aggregates for round count, win count and win rate. Expects one row per round."""
    n_rounds, n_won = F.count("*"), F.count_if(won)
    return [
        n_rounds.alias("rounds"),
        n_won.alias(wins_alias),
        (n_won / n_rounds).alias(rate_alias),
    ]


def _rollup_level(finest_level: str) -> Column:
    """Label each row's aggregation level in a rollup by map and one other column."""
    return (
        F.when(F.grouping_id() == 0, finest_level)
        .when(F.grouping_id() == 1, "map")
        .otherwise("all")
    )


def compute_side_balance(telemetry: Telemetry) -> DataFrame:
    """Compute the T win rate per map and round type (pistol or not), per map, and overall."""
    rounds = get_played_rounds(telemetry.starts, telemetry.ends).filter(is_decided())
    aggregates = _win_rate_aggregates(F.col("winner") == "T", "t_wins", "t_win_rate")
    return (
        _with_map(rounds, telemetry.headers)
        .withColumn("is_pistol_round", game.is_pistol_round())
        .rollup("map", "is_pistol_round")
        .agg(_rollup_level("map_pistol").alias("level"), *aggregates)
        .select("level", "map", "is_pistol_round", "rounds", "t_wins", "t_win_rate")
    )


def pistol_round_conversion(telemetry: Telemetry) -> DataFrame:
    """Compute how often a pistol round's winner also wins the next round, and the next two."""
    round_number = F.col("round")
    pistol_round = F.coalesce(
        *(F.when(round_number.between(n, n + 2), n) for n in game.PISTOL_ROUNDS)
    )

    def get_winner_at(offset: int) -> Column:
        return F.max(
            F.when(round_number == F.col("pistol_round") + offset, F.col("winner"))
        )

    round_winners = (
        get_played_rounds(telemetry.starts, telemetry.ends)
        .withColumn("pistol_round", pistol_round)
        .filter(F.col("pistol_round").isNotNull() & is_decided())
        .groupBy("match_id", "pistol_round")
        .agg(
            *(
                get_winner_at(n).alias(name)
                for n, name in enumerate(("winner", "second", "third"))
            )
        )
        .dropna()
    )
    won_next, won_third = (
        F.col(name) == F.col("winner") for name in ("second", "third")
    )
    return (
        _with_map(round_winners, telemetry.headers)
        .groupBy("map", "pistol_round", "winner")
        .agg(
            F.count("*").alias("pistols"),
            F.count_if(won_next).alias("won_next"),
            F.count_if(won_next & won_third).alias("won_both"),
        )
        .withColumn("conversion_rate", F.col("won_next") / F.col("pistols"))
    )


def opening_kill_impact(telemetry: Telemetry) -> DataFrame:
    """Compute the win rate of the side with the opening kill, and the mean time to that kill.

    Rounds in which both sides get their first kill on the same tick are excluded.
    """
    rounds = get_played_rounds(telemetry.starts, telemetry.ends).drop("reason")
    kills = telemetry.deaths.filter(game.is_enemy_kill()).select(
        *MATCH_TICK_KEYS, game.side_name("attacker_pending_team_num").alias("side")
    )
    t_first, ct_first = (
        F.min(F.when(F.col("side") == side, F.col("tick"))) for side in game.SIDES
    )
    first_tick = F.least(t_first, ct_first)
    opening_side = F.when(~ct_first.eqNullSafe(first_tick), "T").when(
        ~t_first.eqNullSafe(first_tick), "CT"
    )
    opening_kills = (
        join_events_to_rounds(kills, rounds)
        .filter(is_decided())
        .groupBy("match_id", "round", "start_tick", "winner")
        .agg(opening_side.alias("side"), first_tick.alias("tick"))
        .filter(F.col("side").isNotNull())
    )
    return (
        _with_map(opening_kills, telemetry.headers)
        .groupBy("map", "side")
        .agg(
            *_win_rate_aggregates(F.col("winner") == F.col("side"), "wins", "win_rate"),
            F.avg(game.seconds_between("start_tick", "tick")).alias("mean_seconds"),
        )
    )


def post_plant_outcomes(telemetry: Telemetry) -> DataFrame:
    """Compute the T win rate after a round's first plant, by map, site and T player advantage."""
    rounds = get_played_rounds(telemetry.starts, telemetry.ends).drop("reason")
    first_plants = (
        join_events_to_rounds(encode_plant_sites(telemetry.plants), rounds)
        .filter(is_decided())
        .groupBy("match_id", "round", "end_tick", "winner")
        .agg(F.min(F.struct("tick", "bomb_site")).alias("plant"))
        .select("match_id", "end_tick", "winner", "plant.*")
    )
    advantages = compute_side_strength(
        filter_to_event_ticks(telemetry.ticks, telemetry.plants)
    ).select(
        *MATCH_TICK_KEYS, (F.col("t_alive") - F.col("ct_alive")).alias("t_advantage")
    )
    return (
        _with_map(
            first_plants.join(advantages, MATCH_TICK_KEYS, "left"), telemetry.headers
        )
        .groupBy("map", "bomb_site", "t_advantage")
        .agg(
            *_win_rate_aggregates(F.col("winner") == "T", "t_wins", "t_win_rate"),
            F.avg(game.seconds_between("tick", "end_tick")).alias("mean_seconds"),
        )
    )


def compute_area_control(telemetry: Telemetry) -> DataFrame:
    """Compute each side's occupancy per map area, and its win rate in rounds it is present there."""
    rounds = get_played_rounds(telemetry.starts, telemetry.ends).drop("reason")
    place = F.col("last_place_name")
    samples = telemetry.ticks.filter(
        F.col("is_alive") & F.col("team_num").isin(*game.TEAMS) & (place != "")
    ).select(
        *MATCH_TICK_KEYS,
        "steamid",
        place.alias("place"),
        game.side_name("team_num").alias("side"),
    )
    won = (F.col("winner") == F.col("side")).alias("won")
    # Deduplicate states by collecting ticks into a set; the block length bounds its size.
    visits = (
        join_events_to_rounds(samples, rounds)
        .filter(is_decided())
        .groupBy("match_id", "round", "place", "side", "steamid", won, tick_block())
        .agg(F.size(F.collect_set("tick")).alias("samples"))
    )
    return (
        _with_map(visits, telemetry.headers)
        .groupBy("map", "place", "side")
        .agg(
            F.sum("samples").alias("samples"),
            F.count_distinct("steamid").alias("players"),
            F.count_distinct("match_id", "round").alias("rounds"),
            F.expr("count(DISTINCT match_id, round) FILTER (WHERE won)").alias("wins"),
        )
        .withColumn("win_rate", F.col("wins") / F.col("rounds"))
    )


def estimate_active_players(ticks: DataFrame, headers: DataFrame) -> DataFrame:
    """Estimate the distinct player count per map and month, per map, and overall.

    One HyperLogLog sketch is built per map and month, and the totals are unions of those.
    """
    players = ticks.filter(F.col("team_num").isin(*game.TEAMS)).select(
        "match_id", "steamid"
    )
    matches = headers.select(
        "match_id",
        F.col("map_name").alias("map"),
        F.trunc(F.col("recorded_at").cast("date"), "month").alias("month_start"),
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        players.distinct()
        .join(matches.dropna(), "match_id")
        .groupBy("map", "month_start")
        .agg(F.hll_sketch_agg("steamid", SKETCH_BITS).alias("sketch"))
        .rollup("map", "month_start")
        .agg(_rollup_level("map_month").alias("level"), estimate.alias("players"))
        .select("level", "map", "month_start", "players")
    )
