"""File listing, reading and safe-write helpers for any Hadoop-compatible file system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"
_SPARK_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    SUCCESS_MARKER,
    f".{SUCCESS_MARKER}",
    "_temporary",
)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_status_paths(spark: SparkSession, statuses) -> list[str]:
    """Return the paths of a FileStatus array, fetched in bulk to avoid a JVM call per entry."""
    if not statuses:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise a `FileNotFoundError` naming ``what`` if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found at {path}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern. Intended for markers, not data files."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return sorted(_get_status_paths(spark, file_system.globStatus(hadoop_path)))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, even one that Spark's readers treat as hidden."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a hash that changes when a file under the paths is added, removed or rewritten."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return listing.selectExpr(digest).first()[0]


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a success marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def marked_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the success marker, even if the cluster disables it."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def safe_overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``folder`` holds only Spark output.

    Raises `FileExistsError` if the folder contains anything other than Spark's part files and
    markers, to guard against data loss from a mistyped output path.
    """
    file_system, hadoop_path = _resolve_path(rows.sparkSession, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else None
    )
    for path in _get_status_paths(rows.sparkSession, statuses):
        name = path.rsplit("/", 1)[1]
        if not name.startswith(_SPARK_OUTPUT_PREFIXES):
            raise FileExistsError(
                f"will not replace {folder}: {name} is not an earlier output"
            )
    return marked_writer(rows).mode("overwrite")
