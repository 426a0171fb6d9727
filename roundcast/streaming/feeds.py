"""Streaming sources backed by directories of Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession

from roundcast.sources import files
from roundcast.sources.schemas import TABLES, to_ddl, nan_to_null
from roundcast.sources.scratch import new_scratch_path
from roundcast.sources.tables import read_table


def read_feed(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of ``table_name``."""
    files.require_path(spark, path, f"feed of {table_name}")
    reader = spark.readStream.schema(to_ddl(TABLES[table_name]))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nan_to_null(reader.parquet(path))


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, n_batches: int = 3
) -> DataFrame:
    """Replay a static table in about ``n_batches`` micro-batches, for backfills and dry runs.

    A table with enough part files is streamed in place. The file source cannot split a file across
    batches, so a table with too few is first copied, unchanged, into smaller files.
    """
    df = read_table(spark, data_dir, table_name)
    feed_path = f"{data_dir}/{table_name}.parquet"
    n_files = len(df.inputFiles())
    if n_files < max(2, n_batches):
        feed_path = new_scratch_path(spark, f"{table_name}-feed")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            feed_path
        )
        n_files = len(spark.read.schema(df.schema).parquet(feed_path).inputFiles())
    return read_feed(spark, feed_path, table_name, max(1, n_files // n_batches))
