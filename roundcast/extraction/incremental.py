"""A feature store updated incrementally from new and re-uploaded recordings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundcast.extraction.kills import (
    DEFAULT_OPTIONS,
    FeatureOptions,
    kill_features,
    get_finished_recordings,
)
from roundcast.sources.revisions import RevisionTable
from roundcast.sources.schemas import MATCH_FEATURES, to_ddl
from roundcast.sources.scratch import checkpoint
from roundcast.sources.tables import Telemetry

_UPLOAD_COLUMNS = ["match_id", "demo_file", "arrived_at", "batch"]
_STORED_SCHEMA = to_ddl(
    {**MATCH_FEATURES, "arrived_at": "timestamp_ntz", "batch": "string"}
)


def _get_latest_matches(uploads: DataFrame) -> DataFrame:
    """Return the latest ``match_id`` per file name by arrival time, breaking ties by highest id."""
    latest = F.max(F.struct("arrived_at", "match_id")).alias("newest")
    return uploads.groupBy("demo_file").agg(latest).select("newest.match_id")


class FeatureStore:
    """Kill features by recording, where a later upload of a file name replaces an earlier one.

    A batch is stored as its feature rows plus one *upload* row per header, marked by a non-null
    ``batch``. Both are committed atomically in one revision, so the processing state is always
    consistent with the data. The latest upload is determined from the upload rows alone, so the
    result does not depend on batch order or size.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: FeatureOptions = DEFAULT_OPTIONS
    ) -> None:
        self.revisions = RevisionTable(spark, path, schema=_STORED_SCHEMA)
        self.options = options

    def uploads(self) -> DataFrame:
        """Return every ingested recording with its batch name."""
        return (
            self.revisions.read()
            .filter(F.col("batch").isNotNull())
            .select(*_UPLOAD_COLUMNS)
        )

    def read(self) -> DataFrame:
        """Return the features and ``match_id`` for the latest upload of each recording."""
        features = (
            self.revisions.read()
            .filter(F.col("batch").isNull())
            .select(*MATCH_FEATURES)
        )
        return features.join(
            _get_latest_matches(self.uploads()), "match_id", "left_semi"
        )

    def compact(self) -> None:
        """Write a snapshot that excludes features from superseded uploads."""

        def drop_superseded_features(df: DataFrame) -> DataFrame:
            uploads, features = (
                df.filter(f"batch IS {null_check}")
                for null_check in ("NOT NULL", "NULL")
            )
            return uploads.unionByName(
                features.join(_get_latest_matches(uploads), "match_id", "semi")
            )

        self.revisions.compact(drop_superseded_features)

    def _unseen(self, headers: DataFrame) -> DataFrame:
        return get_finished_recordings(headers).join(
            self.uploads(), "match_id", "left_anti"
        )

    def apply_batch(self, name: str, headers: DataFrame, telemetry: Telemetry) -> bool:
        """Ingest a batch of headers, extracting only matches that become a file's latest upload.

        Returns whether any header was new. Applying a batch is idempotent.
        """
        new_headers = checkpoint(self._unseen(headers).withColumn("batch", F.lit(name)))
        if new_headers.isEmpty():
            return False
        new_uploads = new_headers.select(*_UPLOAD_COLUMNS)
        existing_uploads = self.uploads().join(new_uploads, "demo_file", "left_semi")
        latest_matches = _get_latest_matches(new_uploads.unionByName(existing_uploads))
        latest_headers = checkpoint(
            new_headers.join(latest_matches, "match_id", "left_semi").select(
                headers.columns
            )
        )
        features = kill_features(telemetry.of_matches(latest_headers), self.options)
        rows = features.unionByName(new_uploads, allowMissingColumns=True)
        return self.revisions.commit(rows, self.revisions.last_revision() + 1)

    def catch_up(self, telemetry: Telemetry) -> list[str]:
        """Apply all unprocessed headers, one batch per arrival month, oldest first.

        Returns the names of the applied batches. Call again to resume after an interruption.
        """
        arrival_month = F.trunc(F.col("arrived_at").cast("date"), "month")
        pending_months = (
            self._unseen(telemetry.headers).select(arrival_month).distinct()
        )
        applied_batches = []
        for (month_start,) in sorted(pending_months.collect()):
            name = f"{month_start:%Y-%m}"
            self.apply_batch(
                name, telemetry.headers.filter(arrival_month == month_start), telemetry
            )
            applied_batches.append(name)
        return applied_batches


def compact_table(spark: SparkSession, path: str) -> None:
    """Compact a stored table, using `FeatureStore.compact` if it is a feature store."""
    table = RevisionTable.open(spark, path)
    is_feature_store = set(_UPLOAD_COLUMNS) <= set(table.schema.names)
    (FeatureStore(spark, path) if is_feature_store else table).compact()
