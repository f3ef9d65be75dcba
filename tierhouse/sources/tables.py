"""Versioned Parquet tables with atomic commits.

Spark's overwrite deletes existing data before writing, and an interrupted append leaves partial
output. Each write is therefore staged in its own folder and published through a version manifest::

    bronze/events/data/write=8c1f0d9e/partition_month=202506/part-00000.parquet
    bronze/events/versions/2/version.json

A write is invisible until its manifest exists, so a failed job needs no cleanup. This module never
modifies or deletes files; :meth:`Table.obsolete_folders` lists what a retention job can delete.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions import utc
from tierhouse.operators.frames import create_empty_df, create_local_df, union_all
from tierhouse.sources.files import (
    HadoopFileSystem,
    build_file_stream_reader,
    without_wildcards,
)
from tierhouse.sources.schemas import TableSpec, to_ddl
from tierhouse.sources.versions import Batch, Marks, Version, Versions

MONTH_COLUMN = "partition_month"
NO_MONTH = 0

_WRITE = "write"
_PUBLICATIONS_PER_BATCH = 10_000


class ConcurrentModificationError(RuntimeError):
    """Another job modified the data that this job read. Retry the operation."""


def is_external_folder(folder: str) -> bool:
    """Return whether a folder is external to its table; see :meth:`Table.adopt`."""
    return not folder.startswith(f"{_WRITE}=")


def month_of_folder(folder: str) -> int:
    """Return the partition month of a table-managed folder, or ``NO_MONTH``."""
    _, is_partitioned, month = folder.partition(f"/{MONTH_COLUMN}=")
    return int(month) if is_partitioned else NO_MONTH


def prune_folders_by_month(
    folders: Iterable[str], months: Collection[int]
) -> list[str]:
    """Return the partition folders for ``months``, plus any folders without a partition month."""
    return [name for name in folders if month_of_folder(name) in {NO_MONTH, *months}]


class Table:
    """A versioned Parquet table in a warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        fs: HadoopFileSystem,
        path: str,
        spec: TableSpec,
        on_publish: Callable[[Table], None],
    ):
        self.spark = spark
        self.files = fs
        self.spec = spec
        self.data_path = f"{path}/data"
        publish_callback = partial(on_publish, self)
        self.versions = Versions(
            fs, f"{path}/versions", to_ddl(spec.columns), publish_callback
        )

    def version(self) -> Version:
        """Return the latest published version."""
        return self.versions.newest()

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the declared columns from the latest version, or from the given folders.

        The result is a snapshot and is unaffected by later versions.
        """
        return self.read_stored(folders).select(*self.spec.columns)

    def read_stored(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Like :meth:`read`, plus the merge columns and ``partition_month`` for partition pruning."""
        folders = self.version().folders if folders is None else folders
        return self._scan(folders, self.spec.stored_columns)

    def publications(self) -> DataFrame:
        """Return a stream with one row per published version, to trigger downstream jobs.

        Do not stream the data folder directly: it also contains unpublished and compacted
        writes, and excludes external data.
        """
        return build_file_stream_reader(self.spark, _PUBLICATIONS_PER_BATCH).text(
            self.versions.path
        )

    def added_since(
        self, since_version: int | None, current: Version
    ) -> list[str] | None:
        """Return the folders added after ``since_version``, up to and including ``current``.

        Return None if they cannot be determined: there is no starting version, rows were
        overwritten, or retention has deleted one of the folders.
        """
        added = (
            None
            if since_version is None
            else self.versions.added_between(since_version, current.number)
        )
        compacted = set(added or ()) - set(current.folders)
        return (
            added
            if all(self.files.exists(self.location(folder)) for folder in compacted)
            else None
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.files.make_folder(self.data_path)
        self.versions.publish(
            lambda current: None if current.number else Version(added=())
        )

    def adopt(self, path: str) -> None:
        """Register external Parquet data with the table's schema. It is read in place, never modified."""
        fs = HadoopFileSystem(self.spark, path)
        if not fs.exists(path):
            raise FileNotFoundError(f"Nothing to adopt at {path}")
        folder = fs.qualified(path)
        if folder not in self.version().folders:
            self.publish_added([folder])

    def replace(self, rows: DataFrame, marks: Marks | None = None) -> None:
        """Atomically overwrite the table with ``rows``."""
        self.publish_whole(self.write(rows), marks)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, unless ``batch`` has already been committed."""
        if not self.version().holds(batch):
            self.publish_added(self.write(rows), batch)

    @contextmanager
    def appending(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Stage rows, yield the staged data, and publish it unless the block raises."""
        folders = self.write(rows)
        yield self.read(folders)
        self.publish_added(folders)

    def append_rows(self, rows: Iterable[Sequence]) -> None:
        """Append a few local rows, with values in column order, as a single file."""
        self.append(create_local_df(self.spark, rows, self.spec.columns).coalesce(1))

    def write(self, rows: DataFrame) -> list[str]:
        """Stage sorted files without a shuffle and return their unpublished folders."""
        output_df = rows.select(*self.spec.stored_columns)
        if self.spec.month_of:
            return self._write(
                output_df.withColumn(MONTH_COLUMN, self._month()), [MONTH_COLUMN]
            )
        return self._write(output_df, [])

    def write_apart(self, rows: DataFrame, column: str) -> list[str]:
        """Stage a separate :meth:`write` per value of ``column`` in one pass. Partitioned tables only."""
        write_id = uuid4().hex
        (
            rows.withColumns(
                {
                    _WRITE: F.concat_ws("-", F.lit(write_id), column),
                    MONTH_COLUMN: self._month(),
                }
            )
            .select(_WRITE, MONTH_COLUMN, *self.spec.stored_columns)
            .sortWithinPartitions(_WRITE, MONTH_COLUMN, *self.spec.sort_by)
            .write.parquet(
                self.data_path, mode="append", partitionBy=[_WRITE, MONTH_COLUMN]
            )
        )
        write_folders = (
            name for name in self.files.folder_names(self.data_path) if write_id in name
        )
        return [
            folder
            for write_folder in write_folders
            for folder in self._partitions(write_folder)
        ]

    def publish_whole(self, folders: Sequence[str], marks: Marks | None = None) -> None:
        """Publish staged folders as a full overwrite."""
        self.versions.publish(lambda current: Version(folders, None, marks or {}))

    def publish_added(self, folders: Sequence[str], batch: Batch | None = None) -> None:
        """Publish staged folders as an append, at most once per ``batch``."""

        def build_next_version(current: Version) -> Version | None:
            if current.holds(batch):
                return None
            return Version(
                [*current.folders, *folders], folders, batch.marks if batch else {}
            )

        self.versions.publish(build_next_version)

    def exchange(
        self,
        old_folders: Sequence[str],
        new_folders: Sequence[str],
        *,
        added: Sequence[str] | None = None,
        marks: Marks | None = None,
        unchanged_since: Version | None = None,
    ) -> None:
        """Atomically replace ``old_folders`` with ``new_folders``, keeping all other folders.

        See :class:`Version` for ``added`` and ``marks``. Raises
        :class:`ConcurrentModificationError` if any of ``old_folders`` is no longer in the table,
        or if the table's rows have changed since ``unchanged_since``.
        """
        removed = set(old_folders)

        def build_next_version(current: Version) -> Version:
            since = (unchanged_since or current).number
            if self.versions.added_between(
                since, current.number
            ) != [] or removed - set(current.folders):
                raise ConcurrentModificationError(self.spec.name)
            retained = [folder for folder in current.folders if folder not in removed]
            return Version([*retained, *new_folders], added, marks or {})

        self.versions.publish(build_next_version)

    def mark(self, marks: Marks) -> None:
        """Publish a metadata-only version that records ``marks``."""
        self.exchange([], [], added=(), marks=marks)

    def location(self, folder: str) -> str:
        """Return a folder's full path."""
        return folder if is_external_folder(folder) else f"{self.data_path}/{folder}"

    def obsolete_folders(self, unused_since: datetime) -> list[str]:
        """List the table-managed data and version folders not in use since ``unused_since``."""
        if not self.files.exists(self.data_path):
            return []
        in_use = self.versions.folders_in_use(unused_since)
        obsolete_data_paths = [
            self.location(folder)
            for write_folder in self.files.folder_names(self.data_path)
            if self.files.modified_at(self.location(write_folder)) < unused_since
            for folder in self._partitions(write_folder) or [write_folder]
            if folder not in in_use
        ]
        return obsolete_data_paths + self.versions.obsolete(unused_since)

    def _month(self) -> Column:
        column = self.spec.month_of
        day = (
            F.col(column)
            if self.spec.stored_columns[column] == "date"
            else utc.day(column)
        )
        return F.coalesce(utc.month_number(day), F.lit(NO_MONTH))

    def _parquet(
        self, folders: Sequence[str], columns: Mapping[str, str], **options
    ) -> DataFrame:
        paths = (without_wildcards(self.location(folder)) for folder in folders)
        return (
            self.spark.read.schema(to_ddl(columns)).options(**options).parquet(*paths)
        )

    def _scan(self, folders: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
        scan_columns = (
            {**columns, MONTH_COLUMN: "int"} if self.spec.month_of else columns
        )
        managed_folders = [
            folder for folder in folders if not is_external_folder(folder)
        ]
        scans = [
            self._parquet([folder], columns)
            for folder in folders
            if is_external_folder(folder)
        ]
        if self.spec.month_of:
            scans = [scan.withColumn(MONTH_COLUMN, self._month()) for scan in scans]
        if managed_folders:
            read_options = {"basePath": self.data_path} if self.spec.month_of else {}
            scans.append(self._parquet(managed_folders, scan_columns, **read_options))
        if not scans:
            return create_empty_df(self.spark, scan_columns)
        return union_all(scan.select(*scan_columns) for scan in scans)

    def _write(self, rows: DataFrame, partition_by: list[str]) -> list[str]:
        write_folder = f"{_WRITE}={uuid4().hex}"
        if self.spec.sort_by:
            rows = rows.sortWithinPartitions(*partition_by, *self.spec.sort_by)
        rows.write.parquet(self.location(write_folder), partitionBy=partition_by)
        return self._partitions(write_folder) if partition_by else [write_folder]

    def _partitions(self, write_folder: str) -> list[str]:
        return [
            f"{write_folder}/{name}"
            for name in self.files.folder_names(self.location(write_folder))
        ]
