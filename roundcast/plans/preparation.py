"""Queries that inspect, encode and split the feature table before training."""

from pyspark.sql import DataFrame, SparkSession

from roundcast.extraction.kills import match_dataset
from roundcast.learning import drift, encoding, profile
from roundcast.learning.encoding import LABEL, CodeTables
from roundcast.operators import sampling
from roundcast.sources.feature_csv import read_feature_csv, write_feature_csv
from roundcast.sources.scratch import new_scratch_path
from roundcast.sources.tables import Telemetry, read_kills


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows of the feature table."""
    return profile.preview(read_kills(spark, folder))


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the range, mean, spread and missing values of each numeric feature by label."""
    return profile.profile_features(read_kills(spark, folder))


def approx_feature_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate edges of 255 equal-frequency bins for each continuous feature."""
    return profile.compute_feature_bin_edges(read_kills(spark, folder))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each model feature's drift between the training table and the new matches."""
    new_kills = match_dataset(Telemetry.read(spark, folder))
    return drift.compute_feature_drift(read_kills(spark, folder), new_kills)


def feature_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature table to CSV and read it back as the training job would."""
    path = new_scratch_path(spark, "feature-csv")
    write_feature_csv(read_kills(spark, folder), path)
    return read_feature_csv(spark, path)


def label_encoders(spark: SparkSession, folder: str) -> DataFrame:
    """Fit label encoders for the four categorical features and save them for scoring."""
    encoders = CodeTables.fit(read_kills(spark, folder))
    encoders.save(new_scratch_path(spark, "codes"))
    return encoders.table


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 16 numeric model features and the label for each kill."""
    kills = read_kills(spark, folder)
    return encoding.build_training_matrix(kills, CodeTables.fit(kills))


def encode_new_kills(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the training encoders to newly decoded kills, flagging unseen categories."""
    telemetry = Telemetry.read(spark, folder)
    encoders = CodeTables.fit(read_kills(spark, folder))
    return encoding.encode_new_kills(telemetry.deaths, telemetry.headers, encoders)


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random split that holds out exactly 20% of the kills."""
    return sampling.with_holdout(read_kills(spark, folder).select("row_id", LABEL))


def holdout_split_by_recording(spark: SparkSession, folder: str) -> DataFrame:
    """Split by recording so that kills labelled by the same round stay in the same split."""
    kills = read_kills(spark, folder).select("row_id", "demo_file")
    return sampling.with_group_holdout(kills, ["demo_file"])


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the kills to five shuffled folds, stratified by label."""
    return sampling.with_stratified_folds(
        read_kills(spark, folder).select("row_id", LABEL), LABEL
    )
