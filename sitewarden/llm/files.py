"""Direct file I/O from tasks, for formats that Spark has no reader or writer for."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs

BUFFER_BYTES = 1 << 20


def open_file(location: str) -> io.BufferedReader:
    """Open a local, HDFS or object-store file for reading."""
    file_system, path = _resolve_filesystem(location)
    return io.BufferedReader(file_system.open_input_file(path), BUFFER_BYTES)


@contextmanager
def new_file(location: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and move it to ``location`` once it is complete.

    A failed task leaves at most a hidden temporary file. Every task attempt must write the same content.
    """
    file_system, path = _resolve_filesystem(location)
    directory, _, filename = path.rpartition("/")
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    file_system.create_dir(directory)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", location)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))
