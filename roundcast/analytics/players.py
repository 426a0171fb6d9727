"""Player statistics across all matches.

Players are keyed by ``steamid``, since names are neither unique nor stable. One player may appear
in every match, so nothing here sorts or collects all of a player's rows in a single partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundcast.extraction.participants import (
    explode_duels_by_player,
    get_distinct_duels,
)
from roundcast.extraction.rounds import (
    join_events_to_rounds,
    is_decided,
    get_played_rounds,
)
from roundcast.functions import game
from roundcast.operators.ordered import pair_consecutive_states, with_running_sums
from roundcast.operators.quantiles import exact_quantiles
from roundcast.operators.temporal import MATCH_TICK_KEYS
from roundcast.sources.tables import Telemetry


def get_most_frequent_names(rosters: DataFrame) -> DataFrame:
    """Return each player's most frequent ``name``, breaking ties by ascending sort order."""
    name_counts = (
        rosters.filter(F.col("name").isNotNull()).groupBy("steamid", "name").count()
    )
    most_frequent = F.min_by("name", F.struct(-F.col("count"), "name"))
    return name_counts.groupBy("steamid").agg(most_frequent.alias("name"))


def compute_career_stats(telemetry: Telemetry) -> DataFrame:
    """Compute each player's in-round kills, deaths, team kills, suicides and best round by kills."""
    rounds = get_played_rounds(telemetry.starts, telemetry.ends).drop(
        "winner", "reason"
    )
    team = F.col("attacker_pending_team_num")
    kill_type = (
        F.when(F.col("attacker_steamid") == F.col("user_steamid"), "suicides")
        .when(game.is_enemy_kill(), "kills")
        .when(
            team.isin(*game.TEAMS) & (team == F.col("user_pending_team_num")),
            "team_kills",
        )
    )
    deaths = telemetry.deaths.distinct().select(
        *MATCH_TICK_KEYS, "attacker_steamid", "user_steamid", kill_type.alias("deed")
    )
    participants = F.stack(
        F.lit(2), "attacker_steamid", "deed", "user_steamid", F.lit("deaths")
    )
    count_columns = ("kills", "deaths", "team_kills", "suicides")
    career_stats = (
        join_events_to_rounds(deaths, rounds)
        .select("match_id", "round", participants.alias("steamid", "tally"))
        .filter(F.col("steamid").isNotNull())
        .groupBy("steamid", "match_id", "round")
        .agg(
            *(F.count_if(F.col("tally") == name).alias(name) for name in count_columns)
        )
        .groupBy("steamid")
        .agg(
            F.count_distinct("match_id").alias("n_matches"),
            *(F.sum(name).alias(name) for name in count_columns),
            F.max("kills").alias("best_round"),
        )
    )
    ratio = F.try_divide("kills", "deaths").alias("kill_death_ratio")
    return career_stats.join(
        get_most_frequent_names(telemetry.rosters), "steamid", "left"
    ).select("steamid", "name", "n_matches", *count_columns, "best_round", ratio)


def count_round_wins(telemetry: Telemetry) -> DataFrame:
    """Count the rounds each player played, won and survived per side.

    Sides swap during a match, so the side is read from the player's state as each round ends.
    """
    round_ends = (
        get_played_rounds(telemetry.starts, telemetry.ends)
        .filter(is_decided())
        .select("match_id", F.col("end_tick").alias("tick"), "round", "winner")
    )
    states = telemetry.ticks.filter(F.col("team_num").isin(*game.TEAMS)).select(
        *MATCH_TICK_KEYS,
        "steamid",
        game.side_name("team_num").alias("side"),
        "is_alive",
    )
    return (
        states.join(round_ends, MATCH_TICK_KEYS)
        .distinct()
        .groupBy("steamid", "side")
        .agg(
            F.count("*").alias("rounds"),
            F.count_if(F.col("winner") == F.col("side")).alias("wins"),
            F.count_if("is_alive").alias("survived"),
        )
        .withColumn("win_rate", F.col("wins") / F.col("rounds"))
    )


def compute_recent_form(
    deaths: DataFrame, headers: DataFrame, n_matches: int = 10
) -> DataFrame:
    """Compute each player's rolling duel win rate over prior matches, excluding the current one.

    The sum over the last ``n_matches`` is the difference of two running sums.
    """
    match_dates = headers.filter(F.col("recorded_at").isNotNull()).select(
        "match_id", "recorded_at"
    )
    appearances = (
        explode_duels_by_player(get_distinct_duels(deaths))
        .groupBy("steamid", "match_id")
        .agg(
            F.count_if("won").alias("kills"), F.count_if(~F.col("won")).alias("deaths")
        )
        .join(match_dates, "match_id")
        .withColumn("matches", F.lit(1))
    )
    history = with_running_sums(
        appearances,
        ["steamid"],
        ["recorded_at", "match_id"],
        ["matches", "kills", "deaths"],
    )
    lagged_totals = history.select(
        "steamid",
        (F.col("matches_before") + n_matches).alias("matches_before"),
        F.col("kills_before").alias("old_kills"),
        F.col("deaths_before").alias("old_deaths"),
    )
    prior_kills = F.col("kills_before") - F.coalesce("old_kills", F.lit(0))
    prior_deaths = F.col("deaths_before") - F.coalesce("old_deaths", F.lit(0))
    return history.join(lagged_totals, ["steamid", "matches_before"], "left").select(
        "steamid",
        "match_id",
        (F.col("matches_before") + 1).alias("match_number"),
        "kills",
        "deaths",
        prior_kills.alias("prior_kills"),
        prior_deaths.alias("prior_deaths"),
        F.try_divide(prior_kills, prior_kills + prior_deaths).alias("form"),
    )


def compute_movement_stats(ticks: DataFrame) -> DataFrame:
    """Compute each player's distance travelled and exact median speed while alive.

    A step is a pair of consecutive states of a living player in one round. Steps never span a
    death, a round boundary or a missing position.
    """
    is_valid_state = F.col("is_alive") & game.is_live() & game.has_position()
    position = F.when(
        is_valid_state, F.struct("round_start_time", *game.AXES, "last_place_name")
    )
    earlier = F.col("earlier.spot")
    later = F.col("later.spot")
    step_metrics = F.struct(
        game.distance("earlier.spot.", "later.spot.").alias("distance"),
        game.seconds_between("earlier.tick", "later.tick").alias("seconds"),
        (earlier["last_place_name"] != later["last_place_name"]).alias("changes_place"),
    )
    step = F.when(
        earlier["round_start_time"] == later["round_start_time"], step_metrics
    )
    steps = pair_consecutive_states(
        ticks.withColumn("spot", position), ["match_id", "steamid"], ["spot"], step
    ).withColumn("speed", F.col("distance") / F.col("seconds"))
    totals = steps.groupBy("steamid").agg(
        F.count("*").alias("steps"),
        F.sum("distance").alias("distance"),
        F.sum("seconds").alias("seconds"),
        F.count_if("changes_place").alias("place_changes"),
    )
    medians = exact_quantiles(steps, ["steamid"], "speed", median_speed=0.5)
    return totals.join(medians, "steamid").select(
        "steamid", "steps", "distance", "seconds", "median_speed", "place_changes"
    )
