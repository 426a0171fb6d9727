"""Distribute this package so that Python tasks can import it on executors that lack it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from roundcast.sources import files
from roundcast.sources.scratch import new_scratch_path

_PACKAGE_ROOT = Path(__file__).resolve().parents[1]
_LOCK = threading.Lock()
_shipped_app_ids: set[str] = set()


def _build_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_ROOT.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(_PACKAGE_ROOT.parent)), module.read_bytes()
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to all executors, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` already shipped it.
    """
    context = spark.sparkContext
    with _LOCK:
        if _PACKAGE_ROOT.is_dir() and context.applicationId not in _shipped_app_ids:
            path = f"{new_scratch_path(spark, _PACKAGE_ROOT.name)}.zip"
            files.write_bytes(spark, path, _build_archive())
            context.addPyFile(path)
            _shipped_app_ids.add(context.applicationId)
