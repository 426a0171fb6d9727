"""Queries that replay stored tables through the streaming jobs and return the final table."""

from pyspark.sql import DataFrame, SparkSession

from roundcast.learning.model import WinModel
from roundcast.sources.scratch import new_scratch_path
from roundcast.sources.tables import Telemetry, read_kills
from roundcast.streaming import matches, models
from roundcast.streaming.feeds import replay_table


def stream_match_features(spark: SparkSession, folder: str) -> DataFrame:
    """Extract kill features for each completed recording as its header arrives."""
    headers = replay_table(spark, folder, "demo_headers")
    path = new_scratch_path(spark, "features")
    static_telemetry = Telemetry.read(spark, folder)
    return matches.follow_features(headers, lambda: static_telemetry, path).result()


def stream_alive_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alive players per team and tick from a stream with late and duplicate rows."""
    ticks = replay_table(spark, folder, "player_ticks")
    return matches.follow_alive_counts(
        ticks, new_scratch_path(spark, "alive-counts")
    ).result()


def stream_round_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Build round intervals by pairing events from the round start and round end streams."""
    starts, ends = (
        replay_table(spark, folder, name) for name in ("round_start", "round_end")
    )
    return matches.follow_rounds(
        starts, ends, new_scratch_path(spark, "rounds")
    ).result()


def stream_player_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the death stream into a leaderboard of kills and deaths."""
    deaths = replay_table(spark, folder, "player_death")
    return matches.follow_player_totals(
        deaths, new_scratch_path(spark, "player-totals")
    ).result()


def stream_fights(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the death stream into fights, with at most five seconds between deaths."""
    deaths = replay_table(spark, folder, "player_death")
    return matches.follow_fights(deaths, new_scratch_path(spark, "fights")).result()


def stream_model_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Track daily volume, failures, accuracy and log loss per model from the prediction stream."""
    log = replay_table(spark, folder, "prediction_log")
    return models.follow_model_health(
        log, new_scratch_path(spark, "model-health")
    ).result()


def stream_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Score the kill stream with a saved model and return each round's latest win probability."""
    model_path = new_scratch_path(spark, "model")
    WinModel.fit(read_kills(spark, folder)).save(model_path)
    kills = replay_table(spark, folder, "processed_kills")
    model = WinModel.load(spark, model_path)
    return models.follow_win_probability(
        kills, model, new_scratch_path(spark, "win-chances")
    ).result()
