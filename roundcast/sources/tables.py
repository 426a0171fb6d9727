"""Parquet table I/O: schema-validated reads and safe overwrites."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundcast.sources import files
from roundcast.sources.schemas import TABLES, to_ddl, nan_to_null, require_columns

TELEMETRY_TABLES = tuple(
    name for name, schema in TABLES.items() if "match_id" in schema
)
# Maximum number of match ids to inline in an IN filter; larger sets use a join.
MAX_LISTED_MATCHES = 1000


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared schema of table ``name``.

    The stored schema is validated first, because Spark would fill a missing column with nulls.
    """
    files.require_path(spark, path, f"table {name}")
    require_columns(spark.read.parquet(path), TABLES[name], f"table {name} at {path}")
    df = spark.read.schema(to_ddl(TABLES[name])).parquet(path)
    # Logged probabilities are later filtered to [0, 1]. Skip NaN conversion to allow pushdown.
    return df if name == "prediction_log" else nan_to_null(df)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of part files."""
    return read_parquet(spark, f"{folder}/{name}.parquet", name)


def read_kills(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored feature table used for model training."""
    return read_table(spark, folder, "processed_kills")


def write_table(rows: DataFrame, path: str) -> None:
    """Write Parquet to ``path``, overwriting the output of any previous run."""
    files.safe_overwrite_writer(rows, path).parquet(path)


def build_match_filter(
    matches: DataFrame, exact: bool = True
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table to the given distinct ``match_id`` values.

    The ids, or their range for a large batch, are pushed down to the scan to skip the files and
    row groups of other matches. If ``exact`` is false, other matches within the range may remain,
    which avoids a shuffle when a downstream join will drop them anyway.
    """
    match_ids = [row.match_id for row in matches.take(MAX_LISTED_MATCHES + 1)]
    if len(match_ids) <= MAX_LISTED_MATCHES:
        in_match_ids = F.col("match_id").isin(match_ids)
        return lambda rows: rows.filter(in_match_ids)
    in_range = F.col("match_id").between(
        *matches.agg(F.min("match_id"), F.max("match_id")).first()
    )
    if not exact:
        return lambda rows: rows.filter(in_range)
    return lambda rows: rows.filter(in_range).join(matches, "match_id", "left_semi")


class Telemetry:
    """The telemetry tables for a set of decoded matches, each loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self.table = cache(load_table)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Telemetry":
        """Read telemetry from a folder of Parquet tables."""
        return cls(lambda name: read_table(spark, folder, name))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Telemetry":
        """Read telemetry from a catalog database, such as one populated by `append_to_catalog`."""

        def load_table(name: str) -> DataFrame:
            table = spark.table(f"{database}.{name}")
            require_columns(table, TABLES[name], f"table {database}.{name}")
            typed_columns = (
                F.col(column).cast(dtype) for column, dtype in TABLES[name].items()
            )
            return nan_to_null(table.select(*typed_columns).toDF(*TABLES[name]))

        return cls(load_table)

    def append_to_catalog(self, database: str, n_buckets: int) -> None:
        """Append these matches to catalog tables bucketed and sorted by ``match_id``.

        Shuffling once on write avoids later shuffles of the player states, because every
        aggregation and join on them includes ``match_id`` in its key.
        """
        for name in TELEMETRY_TABLES:
            writer = (
                self.table(name).repartition(n_buckets, "match_id").write.mode("append")
            )
            writer.bucketBy(n_buckets, "match_id").sortBy("match_id").saveAsTable(
                f"{database}.{name}", format="parquet"
            )

    @property
    def headers(self) -> DataFrame:
        """Demo headers, one row per recording."""
        return self.table("demo_headers")

    @property
    def rosters(self) -> DataFrame:
        """The players listed in each match."""
        return self.table("player_info")

    @property
    def ticks(self) -> DataFrame:
        """Each player's state at each recorded tick; by far the largest table."""
        return self.table("player_ticks")

    @property
    def starts(self) -> DataFrame:
        """Round start events, including restarts."""
        return self.table("round_start")

    @property
    def ends(self) -> DataFrame:
        """Round end events, where ``round`` is the completed round's number plus one."""
        return self.table("round_end")

    @property
    def plants(self) -> DataFrame:
        """Bomb plant events."""
        return self.table("bomb_planted")

    @property
    def deaths(self) -> DataFrame:
        """Player death events, with or without an attacker."""
        return self.table("player_death")

    def of_matches(self, headers: DataFrame) -> "Telemetry":
        """Return the telemetry filtered to the matches in ``headers``."""
        match_filter = build_match_filter(headers.select("match_id"))
        return Telemetry(
            lambda name: (
                headers if name == "demo_headers" else match_filter(self.table(name))
            )
        )
