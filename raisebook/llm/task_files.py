"""Files that tasks write and read themselves, on storage that all executors share."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

_BUFFER_BYTES = 2**20


def get_part_file_name(extension: str) -> str:
    """The name of the running task's file; every attempt at a task uses the same."""
    return f"part-{TaskContext.get().partitionId():06d}{extension}"


def parse_part_number(name: str) -> Column:
    """The number of the task that wrote the file named in the column `name`."""
    return regexp_extract(name, r"^part-(\d+)", 1).cast("int")


@contextmanager
def committed(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears under `name` only once it is complete.

    An attempt that is lost leaves at most a hidden file, which no reader lists.
    """
    file_system, parent = _resolve_filesystem(folder)
    file_system.create_dir(parent)
    unfinished = posixpath.join(parent, f".{name}.{uuid.uuid4().hex}")
    with file_system.open_output_stream(unfinished, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(unfinished, posixpath.join(parent, name))


def open_input_stream(location: str) -> pa.NativeFile:
    """Open a file to be read from start to end, decompressing it if its name says so."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_stream(path)


def open_random_access(location: str) -> pa.NativeFile:
    """Open a file for random access; one on a mounted disk is mapped into memory."""
    file_system, path = _resolve_filesystem(location)
    if isinstance(file_system, LocalFileSystem):
        return pa.memory_map(path)
    return file_system.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """`location` is an absolute path, with or without a scheme, and is not percent-encoded."""
    return FileSystem.from_uri(
        location if location.startswith("/") else quote(location, "/:@")
    )
