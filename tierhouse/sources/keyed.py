"""Merge-on-read tables that hold one row per key and support upserts.

Updates are rare but can fall anywhere in history, so copy-on-write would rewrite the whole table.
An upsert only appends files: inserts as base data, and updates as corrections that supersede the
older row at read time. A rebuild or compaction merges the corrections into the base data, and
partitions the rows by month if the table is partitioned.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.frames import create_empty_df
from tierhouse.operators.joins import bloom_filter_matches
from tierhouse.operators.latest import top_n_per_key
from tierhouse.sources.schemas import to_ddl
from tierhouse.sources.tables import MONTH_COLUMN, Table, prune_folders_by_month
from tierhouse.sources.versions import Marks, Version

PREVIOUS_COLUMN = "_previous"
UPSERT_NUMBER_COLUMN = "_upsert_number"


def is_correction(folder: str) -> bool:
    """Return whether a folder holds updates to existing rows."""
    return folder.endswith("/correction=true")


class KeyedTable(Table):
    """A table whose spec declares a unique key."""

    def read_stored(self, folders: Sequence[str] | None = None) -> DataFrame:
        return self._current(
            self.version().folders if folders is None else folders, None
        )

    def read_matching(self, keys_df: DataFrame, folders: Sequence[str]) -> DataFrame:
        """Like :meth:`read`, Bloom-filtered to the keys in ``keys_df``. May include false positives."""
        return self._current(folders, keys_df).select(*self.spec.columns)

    def read_months(self, months: Collection[int], folders: Sequence[str]) -> DataFrame:
        """Like :meth:`read`, but prune the partitions of other months."""
        return self.read(prune_folders_by_month(folders, months))

    def first_versions(self, folders: Sequence[str]) -> DataFrame:
        """Read the base rows, ignoring corrections. This gives the table's row count without a join."""
        base_folders = [folder for folder in folders if not is_correction(folder)]
        return self.written_rows(base_folders).select(*self.spec.stored_columns)

    def written_rows(self, folders: Sequence[str]) -> DataFrame:
        """Read all rows in the given folders or files, including superseded rows.

        Reading a version's added folders gives its change feed. ``_previous`` holds the replaced
        row, or null for an insert. ``_upsert_number`` increases with every upsert and is null for
        rows written by a full build.
        """
        cdc_columns = {
            PREVIOUS_COLUMN: f"struct<{to_ddl(self.spec.columns)}>",
            UPSERT_NUMBER_COLUMN: "bigint",
        }
        columns = {**self.spec.stored_columns, **cdc_columns}
        return (
            self._parquet(folders, columns)
            if folders
            else create_empty_df(self.spark, columns)
        )

    def written_rows_of(self, keys_df: DataFrame, folders: Sequence[str]) -> DataFrame:
        """Return :meth:`written_rows` for the keys in ``keys_df``. May include false positives.

        Only the key column is scanned at first. Full rows are then read from the matching files,
        so new keys cause no further reads. The file list collected to the driver is no larger than
        the one Spark already holds for the scan.
        """
        key, matched_files = self.spec.key, []
        if folders:
            file_keys_df = self.written_rows(folders).select(key, "_metadata.file_path")
            lookup_df = keys_df.select(F.col(key).alias("_wanted"))
            candidates_df = bloom_filter_matches(file_keys_df, keys_df, [key])
            matched_df = candidates_df.join(
                lookup_df, F.equal_null(key, "_wanted"), "semi"
            )
            matched_files = [
                unquote(path)
                for (path,) in matched_df.select("file_path").distinct().collect()
            ]
        df = self.written_rows(matched_files)
        return bloom_filter_matches(df, keys_df, [key]) if matched_files else df

    def last_changes(self) -> DataFrame:
        """Return the :meth:`written_rows` added by the latest version; empty unless it was an upsert."""
        return self.written_rows(self.version().added or ())

    def replace(self, rows: DataFrame, marks: Marks | None = None) -> None:
        super().replace(self.regrouped(rows), marks)

    def regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance by month. If left partitioned by key, every task would write to every month."""
        if not self.spec.month_of:
            return df
        return (
            df.withColumn(MONTH_COLUMN, self._month())
            .hint("rebalance", MONTH_COLUMN)
            .drop(MONTH_COLUMN)
        )

    def upsert(
        self, changes_df: DataFrame, read_version: Version, marks: Marks | None = None
    ) -> None:
        """Write the rows that differ from ``read_version``. Each must include ``_previous``."""
        output_df = changes_df.select(
            *self.spec.stored_columns,
            PREVIOUS_COLUMN,
            F.lit(read_version.number + 1).cast("bigint").alias(UPSERT_NUMBER_COLUMN),
            F.col(PREVIOUS_COLUMN).isNotNull().alias("correction"),
        )
        folders = self._write(output_df, ["correction"])
        self.exchange(
            [], folders, added=folders, marks=marks, unchanged_since=read_version
        )

    def _current(self, folders: Sequence[str], keys_df: DataFrame | None) -> DataFrame:
        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if keys_df is None else bloom_filter_matches(df, keys_df, [key])

        key = self.spec.key
        correction_folders = list(filter(is_correction, folders))
        base_df = filter_by_keys(self.first_versions(folders))
        if not correction_folders:
            return base_df
        updates_df = filter_by_keys(self.written_rows(correction_folders))
        latest_df = top_n_per_key(
            updates_df, [key], [F.desc(UPSERT_NUMBER_COLUMN)]
        ).select(*base_df.columns)
        return base_df.join(updates_df.select(key), key, "left_anti").unionByName(
            latest_df
        )
