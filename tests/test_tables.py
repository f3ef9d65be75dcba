"""Tests for warehouse tables: snapshot isolation, idempotency and file layout for range scans."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import assert_same_rows, at, create_df, plan_of, collect_sorted_rows
from tierhouse.functions import utc
from tierhouse.plans.compaction import compact
from tierhouse.plans.events import import_history
from tierhouse.sources import scratch
from tierhouse.sources.schemas import EVENTS
from tierhouse.sources.tables import MONTH_COLUMN, ConcurrentModificationError
from tierhouse.sources.warehouse import Warehouse


@pytest.fixture
def table(warehouse):
    return warehouse[EVENTS]


@pytest.fixture(scope="module")
def first(spark):
    return create_df(spark, EVENTS.columns, awkward.events(Random(1), 300))


@pytest.fixture(scope="module")
def second(spark):
    return create_df(spark, EVENTS.columns, awkward.events(Random(2), 40))


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def assert_table_layout(table) -> None:
    for folder in table.version().folders:
        for file in to_local_path(table.location(folder)).glob("*.parquet"):
            rows = pq.ParquetFile(file).read(EVENTS.sort_by).to_pylist()
            sort_keys = [tuple(row[name] for name in EVENTS.sort_by) for row in rows]
            assert sort_keys == sorted(sort_keys)
            assert all(
                folder.endswith(f"{MONTH_COLUMN}={row['event_ts']:%Y%m}")
                for row in rows
            )


def test_unwritten_table_reads_as_empty(table):
    assert table.read().dtypes == list(EVENTS.columns.items())
    assert table.read().isEmpty()


def test_create_is_idempotent(warehouse, table, first):
    warehouse.create()
    table.append(first)
    warehouse.create()
    assert_same_rows(Warehouse(warehouse.spark, warehouse.root)[EVENTS].read(), first)


def test_sorted_monthly_partitions_support_pruning_and_pushdown(table, first):
    table.append(first)
    assert_table_layout(table)
    june_df = table.read_stored().filter(F.col(MONTH_COLUMN) == 202506)
    plan = plan_of(
        june_df.filter(F.col("event_ts") < at("2025-06-02")).select("event_id")
    )
    assert "PartitionFilters: [isnotnull(partition_month" in plan
    assert "LessThan(event_ts" in plan
    assert "ReadSchema: struct<event_id:string,event_ts:timestamp>" in plan


def test_replace_preserves_reader_snapshot(table, first, second):
    table.replace(first)
    snapshot = table.read()
    table.replace(second)
    assert_same_rows(snapshot, first)
    assert_same_rows(table.read(), second)


def test_concurrent_appends_all_commit(warehouse, table):
    def publish(write_id: int) -> None:
        Warehouse(warehouse.spark, warehouse.root)[EVENTS].publish_added(
            [f"write={write_id}"]
        )

    with ThreadPoolExecutor(8) as executor:
        list(executor.map(publish, range(24)))
    assert sorted(table.version().folders) == sorted(f"write={i}" for i in range(24))


def test_rejects_rewrite_from_stale_version(table, second):
    table.append(second)
    stale_version = table.version()
    table.append(second)
    with pytest.raises(ConcurrentModificationError):
        table.exchange(stale_version.folders, [], unchanged_since=stale_version)
    table.replace(second)
    with pytest.raises(ConcurrentModificationError):
        table.exchange(stale_version.folders, [])


def test_external_data_is_registered_once_and_never_marked_obsolete(
    table, second, tmp_path
):
    path = str(tmp_path / "else [where]")
    second.write.parquet(path)
    table.adopt(path)
    table.adopt(path)
    table.append(second)
    compact(table)
    assert_same_rows(table.read(), second.union(second))
    table.replace(second)
    obsolete = table.obsolete_folders(utc.now() + timedelta(minutes=1))
    managed_paths = table.data_path, table.versions.path
    assert obsolete and all(folder.startswith(managed_paths) for folder in obsolete)
    with pytest.raises(FileNotFoundError):
        table.adopt(str(tmp_path / "absent"))


def test_replaced_folders_become_obsolete_only_after_retention_period(table, second):
    table.replace(second)
    replaced = [table.location(folder) for folder in table.version().folders]
    table.replace(second)
    assert table.obsolete_folders(utc.now() - timedelta(hours=1)) == []
    assert table.obsolete_folders(utc.now() + timedelta(minutes=1)) == replaced


def test_compaction_splits_large_partition(table, first):
    table.append(first.repartition(12))
    may_stats = next(
        stats for stats in compact(table, 12_000) if stats.partition_month == 202505
    )
    assert 1 < may_stats.files_after < may_stats.files_before
    assert_same_rows(table.read(), first)


def test_compaction_splits_identical_rows_across_files(spark, table):
    duplicates = create_df(
        spark, EVENTS.columns, awkward.events(Random(1), 12)[:1] * 3_000
    )
    table.append(duplicates.repartition(12))
    compact(table, 12_000)
    rows_per_file = table.read().groupBy(F.input_file_name()).count().select("count")
    assert max(collect_sorted_rows(rows_per_file)) < (1_600,)
    assert_same_rows(table.read(), duplicates)


def test_scratch_uses_shared_folder_and_cleans_up_only_its_subfolder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(scratch.SHARED_FOLDER_SETTING, str(tmp_path))
    df = scratch.materialize(session.range(3))
    with scratch.temporary_folder(session, "test") as folder:
        assert to_local_path(folder).parent == tmp_path
    assert not to_local_path(folder).exists()
    assert df.count() == 3 and all(str(tmp_path) in file for file in df.inputFiles())


def test_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    folders = []
    df = spark.range(3)
    for _ in range(3):
        df = checkpointer.advance(df.selectExpr("id + 1 AS id"))
        folders.append(to_local_path(df.inputFiles()[0]).parent)
    assert [folder.exists() for folder in folders] == [False, False, True]
    assert collect_sorted_rows(df) == [(3,), (4,), (5,)]


def test_version_log_grows_about_linearly_and_can_be_pruned(
    warehouse, table, monkeypatch
):
    table.create()
    folders = [f"write={i:032}" for i in range(300)]
    log_sizes = []
    for batch in (folders[:150], folders[150:]):
        for folder in batch:
            table.publish_added([folder])
        log_sizes.append(table.files.size(table.versions.path))
    assert log_sizes[1] < 2.3 * log_sizes[0]

    removed = tuple(
        f"{path}/" for path in table.obsolete_folders(utc.now() + timedelta(minutes=1))
    )
    assert len(removed) > 280
    reopened = Warehouse(warehouse.spark, warehouse.root)[EVENTS]
    exists = reopened.files.exists
    monkeypatch.setattr(
        reopened.files, "exists", lambda p: not p.startswith(removed) and exists(p)
    )
    reopened.exchange(folders[:1], ["write=last"])
    assert reopened.version().folders == [*folders[1:], "write=last"]
    assert reopened.versions.added_between(100, 301) is None
