"""Combat analytics: trade kills, teammate support, fights and weapons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundcast.extraction.participants import filter_duel_events, get_distinct_duels
from roundcast.functions import game
from roundcast.operators.lookup import join_null_safe
from roundcast.operators.quantiles import exact_quantiles
from roundcast.operators.temporal import MATCH_TICK_KEYS, filter_to_event_ticks

FIVE_SECONDS_IN_TICKS = 5 * game.TICKS_PER_SECOND
SUPPORT_RANGE = 500.0
FIGHT_COUNT_COLUMNS = ("deaths", "t_deaths", "ct_deaths")


def trade_kills(deaths: DataFrame, max_delay: int = FIVE_SECONDS_IN_TICKS) -> DataFrame:
    """Find duels whose winner was killed within ``max_delay`` ticks, and who made the trade.

    The range join uses buckets of that width, so a duel joins only two buckets of its winner's deaths.
    """
    bucket = F.floor(F.col("tick") / max_delay)
    trade_candidates = (
        filter_duel_events(deaths)
        .groupBy(*MATCH_TICK_KEYS, "user_steamid")
        .agg(F.min("attacker_steamid").alias("avenger_steamid"))
        .select(
            "match_id",
            F.col("user_steamid").alias("attacker_steamid"),
            F.explode(F.array(bucket - 1, bucket)).alias("slot"),
            F.col("tick").alias("trade_tick"),
            "avenger_steamid",
        )
    )
    return (
        get_distinct_duels(deaths)
        .withColumn("slot", bucket)
        .join(trade_candidates, ["match_id", "attacker_steamid", "slot"])
        .filter((F.col("trade_tick") - F.col("tick")).between(1, max_delay))
        .groupBy(*MATCH_TICK_KEYS, "attacker_steamid", "user_steamid")
        .agg(
            F.min("trade_tick").alias("trade_tick"),
            F.min_by("avenger_steamid", "trade_tick").alias("avenger_steamid"),
        )
        .withColumn("delay_seconds", game.seconds_between("tick", "trade_tick"))
    )


def death_isolation(
    deaths: DataFrame, ticks: DataFrame, radius: float = SUPPORT_RANGE
) -> DataFrame:
    """Count each victim's living teammates, overall and within ``radius``, and find the nearest."""
    # Both uses of `states` below must apply the same filters to share one scan.
    is_player = F.col("steamid").isNotNull() & F.col("team_num").isin(*game.TEAMS)
    player_ticks = ticks.filter(is_player & game.has_position())
    player_state = F.struct("is_alive", *game.AXES).alias("body")
    states = filter_to_event_ticks(
        player_ticks.select(*MATCH_TICK_KEYS, "team_num", "steamid", player_state),
        deaths,
    ).distinct()
    team_keys = [*MATCH_TICK_KEYS, "team_num"]
    victim_keys = [*MATCH_TICK_KEYS, "user_steamid"]
    victims = states.toDF(*team_keys, "user_steamid", "victim").join(
        deaths.select(*victim_keys).distinct(), victim_keys
    )

    is_living_teammate = F.col("body.is_alive") & (
        F.col("steamid") != F.col("user_steamid")
    )
    distance = F.when(is_living_teammate, game.distance("victim.", "body."))
    nearest = F.min(
        F.when(is_living_teammate, F.struct(distance.alias("gap"), "steamid"))
    )
    return (
        victims.join(states, team_keys)
        .groupBy(*victim_keys)
        .agg(
            F.count(distance).alias("mates_alive"),
            F.count_if(distance <= radius).alias("mates_near"),
            nearest["steamid"].alias("nearest_steamid"),
            nearest["gap"].alias("nearest_distance"),
        )
    )


def deaths_to_fights(deaths: DataFrame) -> DataFrame:
    """Convert each distinct death (batch or streaming) to a one-death fight for `merge_fights`."""
    team = F.col("user_pending_team_num")
    return (
        deaths.select(*MATCH_TICK_KEYS, "user_steamid", team)
        .distinct()
        .select(
            "match_id",
            F.col("tick").alias("start_tick"),
            F.col("tick").alias("end_tick"),
            F.lit(1).cast("bigint").alias("deaths"),
            game.flag(team == game.T_TEAM).cast("bigint").alias("t_deaths"),
            game.flag(team == game.CT_TEAM).cast("bigint").alias("ct_deaths"),
        )
    )


def merge_fights(fights: DataFrame, max_gap: int = FIVE_SECONDS_IN_TICKS) -> DataFrame:
    """Merge fights within a match that overlap or are at most ``max_gap`` ticks apart.

    Fights that start in the same bucket of that width always merge, so they are pre-aggregated.
    The session window then processes at most one row per bucket, regardless of event volume.
    """
    aggregates = [
        F.min("start_tick").alias("start_tick"),
        F.max("end_tick").alias("end_tick"),
        *(F.sum(name).alias(name) for name in FIGHT_COUNT_COLUMNS),
    ]
    buckets = fights.groupBy("match_id", F.floor(F.col("start_tick") / max_gap)).agg(
        *aggregates
    )
    # Session windows require timestamps, so treat each tick as one microsecond.
    gap_duration = (F.col("end_tick") - F.col("start_tick") + max_gap).cast(
        "decimal(18, 0)"
    ) / 1_000_000
    session = F.session_window(
        F.timestamp_micros("start_tick"), F.make_interval(secs=gap_duration)
    )
    return buckets.groupBy("match_id", session).agg(*aggregates).drop("session_window")


def weapon_stats(kills: DataFrame) -> DataFrame:
    """Compute share of the side's kills, win rate and exact distance quantiles by side and weapon."""
    side = F.col("attacker_team_name")
    weapon_keys = ["attacker_team_name", "weapon"]
    valid_kills = kills.filter(side.isin(*game.SIDES))
    distances = valid_kills.withColumn("distance", game.distance("attacker_", "user_"))
    quantiles = exact_quantiles(
        distances, weapon_keys, "distance", median_distance=0.5, p90_distance=0.9
    )
    won = ((side == "T") == (F.col("t_won_round") == 1)).cast("int")
    usage = valid_kills.groupBy(*weapon_keys).agg(
        F.count("*").alias("kills"), F.avg(won).alias("win_rate")
    )
    weapon_stats = join_null_safe(usage, quantiles, weapon_keys, "left")
    side_totals = valid_kills.groupBy(side).agg(F.count("*").alias("side_kills"))
    share = (F.col("kills") / F.col("side_kills")).alias("share")
    return weapon_stats.join(F.broadcast(side_totals), "attacker_team_name").select(
        *weapon_keys, "kills", share, "win_rate", "median_distance", "p90_distance"
    )
