"""File system utilities for any Hadoop-compatible storage."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

_SCHEME_PATTERN = "^[^/]*/+"
_LINE_PATTERN = r"[^\r\n]*+(?:\r\n?|\n)|[^\r\n]+"


class FileEntry(NamedTuple):
    """A file or folder in a directory listing."""

    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


class ManagedFolder(NamedTuple):
    """A temporary folder with a callback to delete it before the application exits."""

    path: str
    release: Callable[[], None]


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def source_file_key() -> Column:
    """Return the :meth:`HadoopFileSystem.key` of each row's source file."""
    return F.regexp_replace("_metadata.file_path", _SCHEME_PATTERN, "")


def build_file_stream_reader(
    spark: SparkSession, max_files: int | None = None, max_bytes: int | None = None
) -> DataStreamReader:
    """Build a recursive file stream reader, rate-limited by files or bytes per micro-batch."""
    rate_limit = (
        ("maxBytesPerTrigger", max_bytes)
        if max_bytes
        else ("maxFilesPerTrigger", max_files)
    )
    # By default Spark ignores files more than a week older than the newest file.
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d"
    ).option(*rate_limit)


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(self._settings)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def key(self, path: str) -> str:
        """Normalize a qualified path so that it matches across directory listings and scans."""
        return re.sub(_SCHEME_PATTERN, "", self._path(path).toUri().toString())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_compressed(self, path: str) -> bool:
        return self._codecs.getCodec(self._path(path)) is not None

    def modified_at(self, path: str) -> datetime:
        millis = self._system.getFileStatus(self._path(path)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def file_count(self, path: str) -> int:
        """Count the data files under a Spark output folder without listing them in Python."""
        count = self._system.getContentSummary(self._path(path)).getFileCount()
        return count - self.exists(f"{path}/_SUCCESS")

    def folder_names(self, path: str) -> list[str]:
        return [entry.name for entry in self._entries(path) if entry.is_folder]

    def walk(self, path: str) -> list[FileEntry]:
        """Recursively list the files at a path, skipping hidden files that Spark ignores."""
        return [
            file
            for entry in self._entries(path)
            for file in (self.walk(entry.path) if entry.is_folder else [entry])
        ]

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_session_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Create a uniquely named folder that is deleted when the application exits."""
        path = self.qualified(f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder(path)
        self._system.deleteOnExit(self._path(path))

        def release() -> None:
            self._system.delete(self._path(path), True)
            self._system.cancelDeleteOnExit(self._path(path))

        return ManagedFolder(path, release)

    def rename(self, source: str, target: str) -> None:
        self._system.rename(self._path(source), self._path(target))

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    @contextmanager
    def lines(self, path: str) -> Iterator[Iterator[str]]:
        """Lazily read UTF-8 lines with their line endings, decompressing based on file extension."""
        hadoop_path = self._path(path)
        codec = self._codecs.getCodec(hadoop_path)
        stream = self._system.open(hadoop_path)
        decompressed = stream if codec is None else codec.createInputStream(stream)
        with closing(self._jvm.java.util.Scanner(decompressed, "UTF-8")) as scanner:
            yield iter(lambda: scanner.findWithinHorizon(_LINE_PATTERN, 0), None)

    @cached_property
    def _codecs(self) -> JavaObject:
        return self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._settings
        )

    def _entries(self, path: str) -> list[FileEntry]:
        entries = (
            FileEntry(
                status.getPath().toString(), status.isDirectory(), status.getLen()
            )
            for status in self._system.listStatus(self._path(path))
        )
        return sorted(
            entry for entry in entries if not entry.name.startswith(("_", "."))
        )
