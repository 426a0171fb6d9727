"""A versioned Parquet table in which each batch is committed atomically as a numbered revision."""

import math
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roundcast.sources import files

_REVISION_PATH_PATTERN = r"-(\d+)-[0-9a-f]{32}/[^/]+$"
_FOLDER_NAME_PATTERN = re.compile(
    r"/(snapshot|changes|merged(\d+))-(\d+)-[0-9a-f]{32}$"
)
_KEY_METADATA_FLAG = "is_revision_key"
# Number of folders in one compaction tier that are merged into one folder of the next tier.
MERGE_FAN_IN = 4


class _RevisionFolder(NamedTuple):
    """A committed folder covering ``span`` consecutive revisions, ending at ``revision``."""

    revision: int
    span: float
    path: str


@dataclass(frozen=True)
class RevisionTable:
    """A sink for streaming and incremental jobs.

    Each batch is written to a new folder, ``changes-<revision>-<attempt>``, and is committed once
    it has Spark's success marker. Readers ignore partial writes, and folders are immutable.
    Groups of 4, 16, 64, ... consecutive revisions are also merged into one folder, so read and
    write amplification grow only logarithmically with the number of revisions.

    With a ``key``, writes are upserts: a revision's rows replace all earlier rows with that key.
    Otherwise they are appended. Writers supply the key and ``schema``; readers use `open`.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    schema: StructType | str | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "RevisionTable":
        """Open an existing table with its stored key and schema."""
        schema = cls(spark, path).read().schema
        key = [field.name for field in schema if _KEY_METADATA_FLAG in field.metadata]
        return cls(spark, path, key, schema)

    def last_revision(self) -> int:
        """Return the latest committed revision, or -1 if there is none."""
        return max((folder.revision for folder in self._finished()), default=-1)

    def commit(self, df: DataFrame, revision: int) -> bool:
        """Commit a batch if it is newer than the last revision. Return whether it was written."""
        if revision <= self.last_revision():
            return False
        self._write(df, "changes", revision)
        span = 1
        while (revision + 1) % (span * MERGE_FAN_IN) == 0:
            span *= MERGE_FAN_IN
        if span > 1:
            self._merge(revision, span)
        return True

    def read(self) -> DataFrame:
        """Read the current rows. Filters on the key are pushed down to the file scan."""
        return self._read(self._cover())

    def compact(
        self, row_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Write the rows kept by ``row_filter`` as a snapshot that supersedes all older folders."""
        folders = self._cover()
        if folders and folders[0].span < math.inf:
            self._write(
                row_filter(self._read(folders)), "snapshot", folders[0].revision
            )

    def _cover(self) -> list[_RevisionFolder]:
        """Return the fewest folders that cover every revision exactly once, newest first."""
        selected: list[_RevisionFolder] = []
        for folder in sorted(self._finished(), reverse=True):
            if (
                not selected
                or folder.revision <= selected[-1].revision - selected[-1].span
            ):
                selected.append(folder)
        return selected

    def _merge(self, revision: int, span: int) -> None:
        to_merge = [
            folder
            for folder in self._cover()
            if folder.revision - folder.span >= revision - span
        ]
        if len(to_merge) > 1:
            merged_span = revision - to_merge[-1].revision + to_merge[-1].span
            df = self._read(to_merge)
            # Keyed reads already shuffle to find the latest rows, which yields few output files.
            output_df = df if self.key else df.hint("rebalance")
            self._write(output_df, f"merged{merged_span}", revision)

    def _read(self, folders: Sequence[_RevisionFolder]) -> DataFrame:
        paths = [folder.path for folder in folders]
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"no finished revision at {self.path}")
            return self.spark.createDataFrame([], self.schema).limit(0)

        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        df = reader.parquet(*paths)
        if not self.key or len(paths) == 1:
            return df
        revision = F.regexp_extract(
            "_metadata.file_path", _REVISION_PATH_PATTERN, 1
        ).cast("bigint")
        newest_first = Window.partitionBy(*self.key).orderBy(F.desc("_revision"))
        return (
            df.withColumn("_revision", revision)
            .withColumn("_age", F.rank().over(newest_first))
            .filter(F.col("_age") == 1)
            .select(*df.columns)
        )

    def _write(self, df: DataFrame, kind: str, revision: int) -> None:
        folder = f"{self.path}/{kind}-{revision:010d}-{uuid.uuid4().hex}"
        for column in self.key:
            df = df.withMetadata(column, {_KEY_METADATA_FLAG: True})
        files.marked_writer(df).parquet(folder)

    def _finished(self) -> list[_RevisionFolder]:
        folders = []
        for marker in files.glob(self.spark, f"{self.path}/*-*/{files.SUCCESS_MARKER}"):
            if match := _FOLDER_NAME_PATTERN.search(marker.rsplit("/", 1)[0]):
                kind, span, revision = match.groups("1")
                span = math.inf if kind == "snapshot" else int(span)
                folders.append(_RevisionFolder(int(revision), span, match.string))
        return folders
