"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_LOCK = threading.Lock()


def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="roundcast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder that goes when
    the program ends. On a cluster such a folder would be a different one on every machine.
    """
    context = spark.sparkContext
    with _LOCK:
        if context.getCheckpointDir() is None:
            folder = spark.conf.get(CHECKPOINT_SETTING, None)
            if folder is None and context.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            context.setCheckpointDir(folder or _get_temp_folder())
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, preserving partitions and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize as Parquet. Use instead of `checkpoint` for large tables read selectively."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
