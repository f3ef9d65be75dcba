"""Compaction: rewrite the many small files left by ingestion into a few large sorted files."""

from __future__ import annotations

from collections import defaultdict
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.plans.parallel import run_in_parallel
from tierhouse.sources.keyed import is_correction
from tierhouse.sources.tables import (
    NO_MONTH,
    Table,
    is_external_folder,
    month_of_folder,
)

TARGET_FILE_BYTES = 128 * 2**20


class CompactionResult(NamedTuple):
    """File counts of one monthly partition before and after compaction."""

    partition_month: int
    files_before: int
    files_after: int


def compact(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> list[CompactionResult]:
    """Rewrite each month's small files to roughly the target size, without changing any rows.

    Folders of large files are skipped, so the cost scales with the data ingested since the last
    compaction. Each month's files are replaced atomically, and concurrent appends are preserved.
    A keyed table with corrections is fully rewritten to merge them in.
    """
    folders = table.version().folders
    folders_by_month = defaultdict(list)
    needs_full_rewrite = any(map(is_correction, folders))
    for folder in folders:
        if not is_external_folder(folder):
            folders_by_month[
                NO_MONTH if needs_full_rewrite else month_of_folder(folder)
            ].append(folder)

    def compact_month(month: int) -> CompactionResult:
        return CompactionResult(
            month, *_compact_month(table, folders_by_month[month], target_file_bytes)
        )

    return run_in_parallel(table.spark, compact_month, sorted(folders_by_month))


def _compact_month(
    table: Table, folders: list[str], target_bytes: int
) -> tuple[int, int]:
    """Compact one month's folders and return the file counts before and after."""
    folder_bytes = {
        folder: table.files.size(table.location(folder)) for folder in folders
    }
    file_counts = {
        folder: table.files.file_count(table.location(folder)) for folder in folders
    }
    files_before = sum(file_counts.values())
    has_corrections = any(map(is_correction, folders))
    to_compact = [
        folder
        for folder in folders
        if has_corrections
        or folder_bytes[folder] < file_counts[folder] * target_bytes / 2
    ]
    old_file_count = sum(map(file_counts.get, to_compact))
    target_file_count = ceil(sum(map(folder_bytes.get, to_compact)) / target_bytes)
    if target_file_count >= old_file_count and not has_corrections:
        return files_before, files_before

    new_folders = table.write(
        _repartition_by_range(table, to_compact, target_file_count)
    )
    table.exchange(to_compact, new_folders, added=())
    new_file_count = sum(
        table.files.file_count(table.location(folder)) for folder in new_folders
    )
    return files_before, files_before - old_file_count + new_file_count


def _repartition_by_range(
    table: Table, folders: list[str], num_partitions: int
) -> DataFrame:
    """Partition evenly by the table's sort order, so each file covers its own range.

    The row's key, or else its scan position, breaks ties so long runs of equal rows can be split.
    """
    spec = table.spec
    tie_breaker = F.col(spec.key) if spec.key else F.monotonically_increasing_id()
    df = table.read_stored(folders).withColumn("_tie_break", tie_breaker)
    return df.repartitionByRange(num_partitions, *spec.sort_by, "_tie_break")
