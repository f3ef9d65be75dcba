"""Refresh orchestration: build and test silver, then gold from what passed, and record the run."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from graphlib import TopologicalSorter
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tierhouse.functions import utc
from tierhouse.models.quality import CheckResults, evaluate_checks
from tierhouse.operators.frames import create_local_df
from tierhouse.plans.models import Model
from tierhouse.plans.parallel import run_in_parallel
from tierhouse.plans.shop import ALL_MODELS
from tierhouse.sources.schemas import REFRESH_RUNS
from tierhouse.sources.warehouse import Warehouse

OK = "ok"
FAILED = "failed"
SKIPPED = "skipped"
ERROR = "error"

_TABLE_COLUMNS = {
    "table_name": "string",
    "row_count": "bigint",
    "tests_run": "bigint",
    "tests_failed": "bigint",
    "status": "string",
}
_TEST_COLUMNS = {
    "table_name": "string",
    "column_name": "string",
    "test_name": "string",
    "failures": "bigint",
    "passed": "boolean",
}

log = logging.getLogger(__name__)


class TableResult(NamedTuple):
    """The result of refreshing one table."""

    table_name: str
    status: str
    findings: CheckResults
    error: Exception | None = None

    def as_row(self) -> tuple:
        row_count, failures = self.findings
        return (
            self.table_name,
            row_count,
            len(failures),
            len(self.findings.failed),
            self.status,
        )


@dataclass(frozen=True)
class Run:
    """The table and test results of one refresh run."""

    spark: SparkSession
    outcomes: Sequence[TableResult]

    @property
    def status(self) -> str:
        statuses = {result.status for result in self.outcomes}
        return next((status for status in (ERROR, FAILED) if status in statuses), OK)

    def tables(self) -> DataFrame:
        """Return one row per table with its row count, tests run, tests failed and status."""
        return create_local_df(
            self.spark, map(TableResult.as_row, self.outcomes), _TABLE_COLUMNS
        )

    def tests(self) -> DataFrame:
        """Return one row per executed test with its failure count."""
        rows = (
            (result.table_name, check.column, check.test, failures, failures == 0)
            for result in self.outcomes
            for check, failures in result.findings.failures.items()
        )
        return create_local_df(self.spark, rows, _TEST_COLUMNS)


def refresh(
    warehouse: Warehouse,
    models: Sequence[Model] = ALL_MODELS,
    *,
    incremental: bool = False,
    gate: bool = True,
    landed_before: datetime | None = None,
) -> Run:
    """Refresh the silver and gold tables and record the run in ``ops.refresh_runs``.

    Each table is tested after it is published. A failed test leaves the table published and marks
    the run 'failed'. A build error is recorded and then re-raised; the table keeps its previous
    data, and the next run retries the build.

    Args:
        incremental: Merge only data landed since the last run. The result matches a full rebuild.
        gate: Skip a table, keeping its last good version, if its source failed a test.
        landed_before: Rebuild the tables as of this time, such as a month-end close.
    """
    started_at, results = utc.now(), {}

    def is_blocked(model: Model) -> bool:
        blocking_statuses = (ERROR, SKIPPED, FAILED) if gate else (ERROR, SKIPPED)
        return (
            model.source in results
            and results[model.source].status in blocking_statuses
        )

    def build_and_test(model: Model) -> TableResult:
        name = model.table.name
        if is_blocked(model):
            return TableResult(
                name, SKIPPED, evaluate_checks(warehouse[model.table].read(), ())
            )
        try:
            if incremental and landed_before is None:
                model.catch_up(warehouse)
            else:
                model.rebuild(warehouse, landed_before)
            check_results = model.test(warehouse)
        except Exception as error:
            return TableResult(name, ERROR, CheckResults(None, {}), error)
        for check in check_results.failed:
            log.warning(
                "%s: %s has %d failures", name, check, check_results.failures[check]
            )
        return TableResult(name, FAILED if check_results.failed else OK, check_results)

    for level_models in _group_by_dependency_level(models):
        level_results = run_in_parallel(warehouse.spark, build_and_test, level_models)
        results.update(zip((model.table for model in level_models), level_results))

    report = Run(warehouse.spark, list(results.values()))
    _record_run(warehouse, report, started_at)
    for result in report.outcomes:
        if result.error:
            raise result.error
    return report


def _group_by_dependency_level(models: Sequence[Model]) -> Iterator[list[Model]]:
    """Yield groups of models in topological order, each depending only on earlier groups."""
    sorter = TopologicalSorter({model.table: [model.source] for model in models})
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [model for model in models if model.table in ready]
        sorter.done(*ready)


def _record_run(warehouse: Warehouse, report: Run, started_at: datetime) -> None:
    run_metadata = (str(uuid4()), started_at, utc.now(), report.status)
    rows = ((*run_metadata, *result.as_row()) for result in report.outcomes)
    warehouse[REFRESH_RUNS].append_rows(rows)
