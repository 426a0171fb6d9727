"""Readers for a folder with one file of decoded telemetry per match.

In JSON Lines files, each record holds the columns of one event, player state, roster entry or
header. Its ``event`` field names the table it belongs to::

    {"event": "round_start", "match_id": 7, "tick": 960, "round": 1}

Parquet files with the same records are also supported and are much smaller.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundcast.functions.game import RECORDING_SUFFIX
from roundcast.operators.stacking import stack
from roundcast.sources import files
from roundcast.sources.schemas import TABLES, to_ddl, nan_to_null
from roundcast.sources.tables import TELEMETRY_TABLES, Telemetry

EVENT_TABLES = ("round_start", "round_end", "bomb_planted", "player_death")
FILE_FORMATS = ("json", "parquet")
_LINE_SCHEMA = {
    "event": "string",
    **{
        column: dtype
        for table in TELEMETRY_TABLES
        for column, dtype in TABLES[table].items()
    },
}


def read_match_files(
    spark: SparkSession,
    folder: str,
    suffix: str = RECORDING_SUFFIX,
    file_format: str = "json",
) -> DataFrame:
    """Read all records from files ending in ``suffix``, adding the source ``file_name``.

    The suffix is case-sensitive. Returns an empty DataFrame if no files match.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"the file format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    files.require_path(spark, folder, "match folder")
    reader = spark.read.schema(to_ddl(_LINE_SCHEMA))
    records = reader.options(pathGlobFilter=f"*{suffix}", mode="FAILFAST").load(
        folder, file_format
    )
    # Spark reports a URI-encoded name; escape plus signs so they are not decoded as spaces.
    encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return records.withColumn("file_name", F.url_decode(encoded_name))


def extract_event_table(records: DataFrame, event: str) -> DataFrame:
    """Filter to one event type and select its table's columns plus ``file_name``."""
    return records.filter(F.col("event") == event).select(*TABLES[event], "file_name")


def extract_telemetry(records: DataFrame) -> Telemetry:
    """Split records into telemetry tables, using the source file name as the recording's path."""
    df = records.withColumn("path", F.col("file_name"))
    return Telemetry(
        lambda name: nan_to_null(extract_event_table(df, name).drop("file_name"))
    )


def build_load_manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build a manifest with the row count and tick range for each file and event type."""
    events = stack(
        table.select("file_name", F.lit(event).alias("event"), "match_id", "tick")
        for event, table in tables.items()
        if event in EVENT_TABLES
    )
    return events.groupBy("file_name", "event").agg(
        F.min("match_id").alias("match_id"),
        F.count("*").alias("n_rows"),
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
    )
