"""Read and write web archives as indexed, seekable Zstandard bundles of WARC records.

An archive is a directory. ``bundles/`` holds the ``.warc.zst`` files, and the Parquet table
``index`` maps each record to its bundle, frame and offset within that frame. Reads go through the
index, which Spark commits once per task, so orphaned bundles from failed or speculative tasks are
never read.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundcast.llm.documents import ddl_to_arrow_schema, text_bytes
from roundcast.llm.seekable import SeekableReader, SeekableWriter
from roundcast.llm.warc_records import format_record, parse_records
from roundcast.operators.lookup import measure_and_join_lookup
from roundcast.sources.shipping import ship_package
from roundcast.sources.task_files import create_file, open_file

FRAME_BYTES = 1024 * 1024
BUNDLE_BYTES = 1024**3

_FRAMES_PER_TASK = 128
_ROWS_PER_SLICE = 500
_INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"
_RECORDS_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, payload_digest string, "
    "refers_to string, payload binary"
)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _record_id() -> Column:
    """Build a name-based UUID so that a page's id is deterministic across tasks and runs."""
    digest = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    return F.regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` that each duplicate page refers to. Groups by digest, not payload."""
    # Archives record SHA-1 digests, but use SHA-256 here because SHA-1 collisions can be forged.
    hashed_pages = (
        pages.select(
            F.col("page_id").cast("bigint"), "url", text_bytes("html").alias("payload")
        )
        .withColumn("content", F.unhex(F.sha2("payload", 256)))
        .withColumn("record_id", _record_id())
    )
    duplicate_digests = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.expr("max(struct(page_id, record_id, url)) AS original"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    original = F.when(
        F.col("original.record_id") != F.col("record_id"), F.col("original")
    )
    return measure_and_join_lookup(hashed_pages, duplicate_digests, ["content"]).select(
        "record_id", "page_id", "url", "payload", original.alias("original")
    )


@dataclass(frozen=True)
class Archive:
    """A directory of WARC bundles and their index."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = BUNDLE_BYTES,
        level: int = 3,
    ) -> "Archive":
        """Write each row of ``page_id``, ``url`` and ``html`` as a record in a new archive.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
        ``page_id`` is stored as a response record and the rest as revisit records. Null ``html``
        becomes an empty payload. A null id ranks lowest and, like a null URL, is omitted from the
        header; spaces and control characters in a URL are percent-encoded. Duplicate rows produce
        identical records. Other columns are ignored, and empty input produces an empty archive.
        """
        ship_package(pages.sparkSession)
        warc_date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        entry_type = pa.struct(ddl_to_arrow_schema(_INDEX_SCHEMA))

        def write_bundles(rows: Iterator[dict]) -> Iterator[tuple]:
            for first_row in rows:
                bundle = f"{uuid.uuid4().hex}.warc.zst"
                with create_file(f"{path}/bundles/{bundle}") as sink:
                    writer = SeekableWriter(sink, frame_bytes, level)
                    for page in chain([first_row], rows):
                        record = format_record(page, warc_date)
                        location = bundle, *writer.add(record), len(record)
                        yield page["record_id"], page["page_id"], *location
                        if sink.tell() >= bundle_bytes:
                            break
                    writer.finish()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = write_bundles(_iter_rows(batches))
            while chunk := list(islice(entries, _ROWS_PER_SLICE)):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, entry_type))

        index = _with_originals(pages, min_revisit_bytes).mapInArrow(
            write_partition, _INDEX_SCHEMA
        )
        index.write.parquet(f"{path}/index")
        return cls(pages.sparkSession, path)

    def index(self) -> DataFrame:
        """Read the index of each record's ``bundle``, ``frame``, ``offset`` and ``length``."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    def records(self) -> DataFrame:
        """Read all records and verify them against their digests. Frames are read in parallel.

        A revisit record has no ``payload``; its ``refers_to`` is the ``record_id`` of the response
        record that holds the payload.
        """
        frames = self.index().filter("offset = 0").select("bundle", "frame")
        return self._read(
            frames, frames.count(), lambda content, _: parse_records(content)
        )

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Look up `records` by ``record_id``, reading only the frames that contain them."""
        entries = self.index().join(
            record_ids.select("record_id"), "record_id", "left_semi"
        )
        frames = entries.groupBy("bundle", "frame").agg(
            F.collect_list("offset").alias("offsets")
        )

        def parse_at_offsets(content: bytes, frame: dict) -> Iterator[dict]:
            return (next(parse_records(content, offset)) for offset in frame["offsets"])

        return self._read(frames, frames.count(), parse_at_offsets)

    def _read(
        self,
        frames: DataFrame,
        n_frames: int,
        parse_frame: Callable[[bytes, dict], Iterator[dict]],
    ) -> DataFrame:
        ship_package(self.spark)
        path = self.path
        schema = ddl_to_arrow_schema(_RECORDS_SCHEMA)

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for bundle, bundle_frames in groupby(
                _iter_rows(batches), key=lambda frame: frame["bundle"]
            ):
                with open_file(f"{path}/bundles/{bundle}") as source:
                    reader = SeekableReader(source)
                    for frame in bundle_frames:
                        records = parse_frame(reader.frame(frame["frame"]), frame)
                        yield pa.RecordBatch.from_pylist(list(records), schema)

        parallelism = self.spark.sparkContext.defaultParallelism
        n_partitions = max(parallelism, math.ceil(n_frames / _FRAMES_PER_TASK))
        partitioned = frames.repartitionByRange(n_partitions, "bundle", "frame")
        return partitioned.sortWithinPartitions("bundle", "frame").mapInArrow(
            read_frames, _RECORDS_SCHEMA
        )
