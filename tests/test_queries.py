"""Test each registered query against its reference SQL on sample, edge-case and empty inputs."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple
from uuid import UUID

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests import awkward
from tests.support import (
    assert_same_table,
    data_dir,
    plan_of,
    recorded_writes,
    collect_sorted_rows,
    run_reference_sql,
)
from tierhouse.plans.refresh import refresh
from tierhouse.queries.inputs import InputTables
from tierhouse.queries.registry import QUERIES
from tierhouse.queries.statements import has_sql
from tierhouse.sources.schemas import LANDING_TABLES, LINEAGE_COLUMNS

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


class QueryResults(NamedTuple):
    folder: str
    runs: dict[str, Future]
    written: dict[str, DataFrame]

    def table(self, name: str) -> pa.Table:
        return self.runs[name].result()[0]

    def plan(self, name: str) -> str:
        return plan_of(self.runs[name].result()[1])


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def results(request, spark, strained, tmp_path_factory):
    """Run all queries in a thread pool, since a single query leaves most cores idle on small inputs."""
    if request.param == "sample":
        session, input_dir = spark, data_dir("sf0.01")
    else:
        session, seed = (strained, 1) if request.param == "awkward" else (spark, None)
        input_dir = awkward.write_inputs(tmp_path_factory.mktemp(request.param), seed)

    def run_query(query) -> tuple[pa.Table, DataFrame]:
        result_df = query(session, input_dir)
        return result_df.toArrow(), result_df

    pool = ThreadPoolExecutor(6)
    with recorded_writes() as writes:
        futures = {
            name: pool.submit(run_query, query) for name, query in QUERIES.items()
        }
        yield QueryResults(input_dir, futures, writes)
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(has_sql, QUERIES)))
def test_query_matches_reference_sql(results, name):
    assert_same_table(results.table(name), run_reference_sql(results.folder, name))


@pytest.mark.parametrize("dataset", ["customers", "orders"])
def test_csv_landing_matches_reference_except_for_random_load_ids(results, dataset):
    actual = results.table(f"bronze_{dataset}_csv")
    expected = run_reference_sql(results.folder, f"delivered_{dataset}")
    assert_same_table(actual.drop("load_id"), expected.drop("load_id"))

    def count_rows_per_load(table: pa.Table) -> list[tuple]:
        counts = table.group_by(list(LINEAGE_COLUMNS)).aggregate([([], "count_all")])
        return collect_sorted_rows(counts.drop("load_id"))

    assert count_rows_per_load(actual) == count_rows_per_load(expected)
    assert all(UUID(load_id) for load_id in actual["load_id"].unique().to_pylist())


def test_compaction_preserves_all_months_with_one_file_each(results):
    report = results.table("compact_bronze_events")
    file_count_columns = ["files_before", "files_after"]
    assert_same_table(
        report.drop(file_count_columns),
        run_reference_sql(results.folder, "events_per_month"),
    )
    assert all(
        before >= after == 1
        for before, after in collect_sorted_rows(report.select(file_count_columns))
    )


def test_query_plans_have_no_cross_joins_or_python_udfs(results):
    for name in QUERIES:
        assert not [
            operator
            for operator in UNSCALABLE_OPERATORS
            if operator in results.plan(name)
        ], name
    with ThreadPoolExecutor(6) as pool:
        for plan in pool.map(plan_of, list(results.written.values())):
            assert not [
                operator for operator in UNSCALABLE_OPERATORS if operator in plan
            ], plan


def test_lenient_parsing_only_fills_in_null_timestamps(results):
    rows = collect_sorted_rows(results.table("best_effort_times_to_gold"))
    assert all(
        default_ts in (None, lenient_ts) for _, _, default_ts, lenient_ts in rows
    )
    assert len({row[:2] for row in rows}) == len(rows)
    if results.folder == data_dir("sf0.01"):
        assert sum(lenient_ts is None for *_, lenient_ts in rows) < 0.04 * len(rows)


def test_reports_from_warehouse_match_reference_sql(spark, tmp_path):
    input_dir = awkward.write_inputs(tmp_path, seed=5)
    warehouse = InputTables(spark, input_dir).loaded_warehouse(*LANDING_TABLES)
    refresh(warehouse)

    def check_report(name: str) -> None:
        result = QUERIES[name](spark, warehouse.root).toArrow()
        if has_sql(name):
            assert_same_table(result, run_reference_sql(input_dir, name))

    modules = ("inspection", "audits", "commerce", "behaviour")
    report_names = [
        name for name, query in QUERIES.items() if query.__module__.endswith(modules)
    ]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(check_report, report_names))


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in docs] == []
