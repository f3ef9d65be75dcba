"""Files that tasks write and read by byte range, on any storage that PyArrow reaches."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file for ``read`` and ``read_at(length, offset)``."""
    system, location = _resolve_filesystem(path)
    return system.open_input_file(location)


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a file under a fresh name, which it bears only once it is complete.

    Two attempts of a task never write to the same file. Readers learn names from the rows that
    the successful attempt returned, so what a lost attempt left behind is never read.
    """
    name = uuid4().hex + suffix
    system, location = _resolve_filesystem(folder)
    system.create_dir(location)
    with system.open_output_stream(
        f"{location}/{name}.open", compression=None
    ) as stream:
        yield name, stream
    system.move(f"{location}/{name}.open", f"{location}/{name}")


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Hadoop writes a qualified path without URL escapes, and calls S3 ``s3a``."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
