"""Queries on rounds, maps, players and positions."""

from pyspark.sql import DataFrame, SparkSession

from roundcast.analytics import (
    combat,
    game_states,
    maps,
    players,
    positions,
    ratings,
    rounds,
    squads,
    swings,
)
from roundcast.evaluation import predictions
from roundcast.sources.tables import Telemetry, read_kills, read_table


def round_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the round-by-round scoreboard for every match."""
    return rounds.round_summary(Telemetry.read(spark, folder))


def match_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's final score and winning team, accounting for side swaps."""
    return rounds.match_results(Telemetry.read(spark, folder))


def round_state_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled game state at every recorded tick of each round."""
    return rounds.build_state_timeline(Telemetry.read(spark, folder))


def clutch_situations(spark: SparkSession, folder: str) -> DataFrame:
    """Find clutches (a side's last survivor facing living opponents) and their outcomes."""
    return rounds.clutch_situations(Telemetry.read(spark, folder))


def map_side_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the T-side win rate per map for pistol and non-pistol rounds, with totals."""
    return maps.compute_side_balance(Telemetry.read(spark, folder))


def pistol_round_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often the winner of a pistol round also wins the next two rounds."""
    return maps.pistol_round_conversion(Telemetry.read(spark, folder))


def opening_kill_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the round win rate of the side that gets the opening kill, by map."""
    return maps.opening_kill_impact(Telemetry.read(spark, folder))


def post_plant_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the T-side post-plant win rate by map, bomb site and player advantage."""
    return maps.post_plant_outcomes(Telemetry.read(spark, folder))


def place_control_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each side's occupancy of each map area and its win rate when occupying it."""
    return maps.compute_area_control(Telemetry.read(spark, folder))


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct active players per map and month, with totals."""
    telemetry = Telemetry.read(spark, folder)
    return maps.estimate_active_players(telemetry.ticks, telemetry.headers)


def player_career_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count each player's kills, deaths, team kills and suicides across all matches."""
    return players.compute_career_stats(Telemetry.read(spark, folder))


def player_round_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Compute round win and survival statistics per player and side."""
    return players.count_round_wins(Telemetry.read(spark, folder))


def player_recent_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's pre-match form over a rolling window of their previous ten matches."""
    telemetry = Telemetry.read(spark, folder)
    return players.compute_recent_form(telemetry.deaths, telemetry.headers)


def player_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's distance travelled and speed while alive."""
    return players.compute_movement_stats(read_table(spark, folder, "player_ticks"))


def player_duel_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Fit player ratings from duel outcomes, adjusted for opponent strength."""
    return ratings.fit_duel_ratings(read_table(spark, folder, "player_death"))


def squad_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group players who regularly queue together into squads."""
    return squads.assign_squads(read_table(spark, folder, "player_info"))


def trade_kills(spark: SparkSession, folder: str) -> DataFrame:
    """Find kills that were traded within five seconds."""
    return combat.trade_kills(read_table(spark, folder, "player_death"))


def death_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each victim's distance to the nearest living teammate."""
    telemetry = Telemetry.read(spark, folder)
    return combat.death_isolation(telemetry.deaths, telemetry.ticks)


def weapon_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute kill share, kill distance and attacker-side win rate per weapon and side."""
    return combat.weapon_stats(read_kills(spark, folder))


def kill_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Build a heatmap of each side's death locations and the associated round outcomes."""
    return positions.kill_heatmap(read_kills(spark, folder))


def kill_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find the eight main kill hotspots on each map."""
    return positions.find_kill_hotspots(read_kills(spark, folder))


def win_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the observed T-side win rate by players alive, bomb state and time remaining."""
    return game_states.win_rate_by_state(read_kills(spark, folder))


def state_chain_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the T-side win probability in each game state from observed state transitions."""
    return game_states.chain_win_probability(read_kills(spark, folder))


def win_probability_added(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the win probability each attacker's kills added for their side, per model."""
    log = read_table(spark, folder, "prediction_log")
    kill_cols = ["demo_file", "round", "tick", "attacker_name", "attacker_team_name"]
    return swings.win_probability_added(
        predictions.get_scored_predictions(log, *kill_cols)
    )


def biggest_comebacks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten rounds won from the lowest predicted win probability, per model and map."""
    log = read_table(spark, folder, "prediction_log")
    return swings.biggest_comebacks(
        predictions.get_evaluable_predictions(log, "map", "demo_file", "round", "tick")
    )
