"""File I/O from Python tasks, for formats that have no Spark data source."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, resolved_path = _resolve_path(path)
    return file_system.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename on success, so failed tasks never publish partial output."""
    file_system, resolved_path = _resolve_path(path)
    parent_dir = resolved_path.rsplit("/", 1)[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)
