"""Round analytics: summaries, match results, state timelines and clutches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundcast.extraction.rounds import (
    join_events_to_rounds,
    is_decided,
    get_played_rounds,
)
from roundcast.extraction.state import compute_side_strength
from roundcast.functions import game
from roundcast.operators.temporal import MATCH_TICK_KEYS, filter_to_event_ticks
from roundcast.sources.scratch import checkpoint
from roundcast.sources.tables import Telemetry

ROUND_KEYS = ["match_id", "round"]


def _with_running_score(rounds: DataFrame) -> DataFrame:
    """Add the running score and win streak. Each match's window holds only one row per round."""
    round_number = F.col("round")
    winner = F.col("winner")
    window = Window.partitionBy("match_id").orderBy("round")
    continues_streak = (F.lag(round_number).over(window) == round_number - 1) & (
        F.lag(winner).over(window) == winner
    )
    streak_start = F.max(F.when(~F.col("continues"), round_number)).over(window)
    streak = F.when(winner.isNull(), 0).otherwise(round_number - streak_start + 1)
    return rounds.withColumn(
        "continues", F.coalesce(continues_streak, F.lit(False))
    ).select(
        *rounds.columns,
        F.count_if(winner == "T").over(window).alias("t_wins"),
        F.count_if(winner == "CT").over(window).alias("ct_wins"),
        streak.cast("bigint").alias("streak"),
    )


def round_summary(telemetry: Telemetry) -> DataFrame:
    """Summarize each round: outcome, duration, deaths, plant, running score and streak."""
    rounds = get_played_rounds(telemetry.starts, telemetry.ends)
    deaths = telemetry.deaths.distinct().select(
        *MATCH_TICK_KEYS, F.col("tick").alias("death_tick")
    )
    plants = telemetry.plants.select(
        *MATCH_TICK_KEYS, F.col("tick").alias("plant_tick")
    )
    events = (
        join_events_to_rounds(
            deaths.unionByName(plants, allowMissingColumns=True), rounds
        )
        .groupBy(*ROUND_KEYS)
        .agg(
            F.count("death_tick").alias("deaths"),
            F.min("death_tick").alias("first_death_tick"),
            F.min("plant_tick").alias("plant_tick"),
        )
    )
    summary = rounds.join(events, ROUND_KEYS, "left").select(
        *rounds.columns,
        game.seconds_between("start_tick", "end_tick").alias("seconds"),
        F.coalesce("deaths", F.lit(0)).alias("deaths"),
        "first_death_tick",
        "plant_tick",
    )
    return _with_running_score(summary)


def match_results(telemetry: Telemetry) -> DataFrame:
    """Count each match's decided rounds by winning team, using the roster's team numbers.

    A majority vote over player states at round end determines whether the teams have swapped
    sides. Rounds with no states or a tied vote count as ``unassigned``.
    """
    rounds = get_played_rounds(telemetry.starts, telemetry.ends).filter(is_decided())
    ends = rounds.select("match_id", F.col("end_tick").alias("tick"), "winner")
    player_teams = (
        telemetry.rosters.groupBy("match_id", "steamid")
        .agg(F.min_by("team_number", "seq").alias("team"))
        .filter(F.col("team").isin(*game.TEAMS))
    )
    votes = (
        filter_to_event_ticks(
            telemetry.ticks.filter(F.col("team_num").isin(*game.TEAMS)), ends
        )
        .select(*MATCH_TICK_KEYS, "steamid", "team_num")
        .distinct()
        .join(player_teams, ["match_id", "steamid"])
        .groupBy(*MATCH_TICK_KEYS)
        .agg(F.expr("sum(if(team_num = team, 1, -1))").alias("unswapped"))
    )
    team_2_net_votes = F.expr("if(winner = 'T', 1, -1) * coalesce(unswapped, 0)")
    score_diff = F.col("team_2_wins") - F.col("team_3_wins")
    return (
        ends.join(votes, MATCH_TICK_KEYS, "left")
        .groupBy("match_id")
        .agg(
            F.count("*").alias("rounds"),
            F.count_if(team_2_net_votes > 0).alias("team_2_wins"),
            F.count_if(team_2_net_votes < 0).alias("team_3_wins"),
            F.count_if(team_2_net_votes == 0).alias("unassigned"),
        )
        .withColumn(
            "winning_team",
            F.when(score_diff > 0, game.T_TEAM).when(score_diff < 0, game.CT_TEAM),
        )
    )


def build_state_timeline(telemetry: Telemetry) -> DataFrame:
    """Build the labelled game state at each recorded tick of a round, for win-probability curves."""
    rounds = get_played_rounds(telemetry.starts, telemetry.ends).drop("reason")
    # Checkpoint to avoid rescanning the large player state table for the plant clock lookup.
    tick_states = checkpoint(
        compute_side_strength(telemetry.ticks).drop("t_player", "ct_player")
    )
    first_plants = (
        join_events_to_rounds(telemetry.plants.select(*MATCH_TICK_KEYS), rounds)
        .groupBy(*ROUND_KEYS)
        .agg(F.min("tick").alias("tick"))
        .join(tick_states, MATCH_TICK_KEYS, "left")
        .select(
            *ROUND_KEYS,
            F.col("tick").alias("plant_tick"),
            F.col("clock").alias("plant_clock"),
        )
    )
    is_planted = F.col("plant_tick") <= F.col("tick")
    return (
        join_events_to_rounds(tick_states, rounds)
        .join(first_plants, ROUND_KEYS, "left")
        .select(
            *MATCH_TICK_KEYS,
            "round",
            "t_alive",
            "ct_alive",
            game.flag(is_planted).alias("is_bomb_planted"),
            game.time_left(is_planted).alias("round_time_left"),
            game.t_won().alias("t_won_round"),
        )
    )


def clutch_situations(telemetry: Telemetry) -> DataFrame:
    """Find the first tick in each round at which a side's last player faced living opponents.

    ``kills`` counts that player's kills in the rest of the round.
    """
    rounds = get_played_rounds(telemetry.starts, telemetry.ends).drop("reason")

    def get_side_columns(
        side: str, prefix: str, opponent_prefix: str
    ) -> list[Column | str]:
        return [
            F.lit(side),
            f"{prefix}_player",
            f"{prefix}_alive",
            f"{opponent_prefix}_alive",
        ]

    both_sides = F.stack(
        F.lit(2), *get_side_columns("T", "t", "ct"), *get_side_columns("CT", "ct", "t")
    )
    clutch_states = (
        compute_side_strength(telemetry.ticks.filter("is_alive"))
        .select(
            *MATCH_TICK_KEYS, both_sides.alias("side", "steamid", "alive", "opponents")
        )
        .filter((F.col("alive") == 1) & (F.col("opponents") > 0))
    )
    clutches = (
        join_events_to_rounds(clutch_states, rounds)
        .groupBy(
            *ROUND_KEYS, "side", F.col("winner").eqNullSafe(F.col("side")).alias("won")
        )
        .agg(
            F.min("tick").alias("tick"),
            F.min_by("steamid", "tick").alias("steamid"),
            F.min_by("opponents", "tick").alias("opponents"),
        )
    )
    deaths = telemetry.deaths.distinct().select(
        *MATCH_TICK_KEYS, F.col("attacker_steamid").alias("steamid")
    )
    kills = join_events_to_rounds(deaths, rounds).select(
        *ROUND_KEYS, "steamid", F.col("tick").alias("kill_tick")
    )
    clutch_keys = [*ROUND_KEYS, "side", "tick", "steamid", "opponents"]
    return (
        clutches.join(kills, [*ROUND_KEYS, "steamid"], "left")
        .groupBy(*clutch_keys, "won")
        .agg(F.count_if(F.col("kill_tick") > F.col("tick")).alias("kills"))
        .select(*clutch_keys, "kills", "won")
    )
