"""Feature extraction queries over match telemetry, including the intermediate steps."""

from pyspark.sql import DataFrame, SparkSession

from roundcast.extraction import jobs, kills, participants, plants, rounds, state
from roundcast.extraction.incremental import FeatureStore
from roundcast.sources.scratch import new_scratch_path, stage
from roundcast.sources.tables import Telemetry, read_table


def match_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the labelled 21-column kill feature table from all decoded matches."""
    return kills.match_dataset(Telemetry.read(spark, folder))


def match_dataset_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Run the extraction job: export the kill features as CSV and return the rows written."""
    telemetry = Telemetry.read(spark, folder)
    features = stage(kills.match_dataset(telemetry), "features")
    jobs.export_features(
        features, telemetry.headers, new_scratch_path(spark, "feature-csv")
    )
    return features


def validate_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each match for extraction and quarantine the invalid ones."""
    return jobs.sort_out_matches(
        spark, folder, new_scratch_path(spark, "validation")
    ).drop("reasons")


def upsert_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert monthly batches into the feature store, with re-uploads replacing earlier versions."""
    store = FeatureStore(spark, new_scratch_path(spark, "feature-store"))
    store.catch_up(Telemetry.read(spark, folder))
    return store.read()


def union_feature_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Union the existing feature export and newly extracted features into one training table."""
    existing_features = read_table(spark, folder, "processed_kills")
    return kills.union_batches(
        {"old": existing_features, "new": match_dataset(spark, folder)}
    )


def round_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seconds elapsed in the round at each recorded tick, excluding warm-up."""
    return state.get_round_clock_readings(read_table(spark, folder, "player_ticks"))


def alive_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alive players per team at each recorded tick."""
    return state.count_alive_players(read_table(spark, folder, "player_ticks"))


def round_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's rounds as tick intervals, with the start and end of live play."""
    telemetry = Telemetry.read(spark, folder)
    return rounds.build_round_intervals(telemetry.starts, telemetry.ends)


def assign_death_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each death to its round, with the reason extraction keeps or drops it."""
    telemetry = Telemetry.read(spark, folder)
    return rounds.assign_death_rounds(
        telemetry.deaths, telemetry.starts, telemetry.ends
    )


def round_pairing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report where pairing round starts and ends by position differs from pairing by number."""
    telemetry = Telemetry.read(spark, folder)
    return rounds.audit_round_pairing(
        telemetry.starts, telemetry.ends, telemetry.deaths
    )


def bomb_plants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bomb plants made during a round, with site letter, round and clock time."""
    return plants.bomb_plants(Telemetry.read(spark, folder))


def enrich_plants_last_known(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each bomb plant with the planter's last known position."""
    telemetry = Telemetry.read(spark, folder)
    return plants.locate_plants(telemetry.plants, telemetry.ticks)


def kill_bomb_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each kill with its point-in-time bomb state."""
    return plants.get_bomb_state_at_kills(Telemetry.read(spark, folder))


def kill_alive_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each kill with the attacker's and victim's teams and their alive counts."""
    telemetry = Telemetry.read(spark, folder)
    return kills.kill_alive_counts(telemetry.deaths, telemetry.ticks)


def enrich_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each death with the attacker's and victim's location, team and alive status."""
    telemetry = Telemetry.read(spark, folder)
    return participants.enrich_events(
        telemetry.deaths.select(
            "match_id", "tick", "attacker_steamid", "user_steamid", "weapon"
        ),
        telemetry.ticks,
        roles=["attacker", "user"],
        properties=["last_place_name", "team_num", "is_alive"],
    )


def teammates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the players on each gamer tag's team, per match."""
    return participants.get_teammates(read_table(spark, folder, "player_info"))
