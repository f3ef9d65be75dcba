"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.queries.inputs import INPUT_COLUMNS
from tierhouse.queries.statements import render_duckdb_sql
from tierhouse.sources.schemas import to_ddl

Columns = str | Mapping[str, str]


class InjectedFailure(RuntimeError):
    """Raised by tests to simulate a failure."""


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(text: str) -> datetime:
    """Parse an ISO timestamp without an offset as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(schema: Columns, rows: Iterable) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    struct = StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    records = [
        r if isinstance(r, dict) else dict(zip(struct.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def create_df(spark: SparkSession, schema: Columns, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def evaluate_expression(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> dict:
    """Evaluate an expression over column ``text`` on executors and map each text to its result."""
    df = create_df(spark, "text string", zip(texts)).repartition(2)
    result = df.select("text", expression).toArrow()
    return dict(zip(*(column.to_pylist() for column in result.columns)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples with timezone-aware timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable) -> list[tuple]:
    """Sort rows that may contain nulls or NaN. Doubles are compared last, as sums vary slightly."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_key, [f"{value:.6e}" for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def run_reference_sql(input_dir: str, query_name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB against the tables in ``input_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_COLUMNS:
            connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        return connection.sql(render_duckdb_sql(query_name)).to_arrow_table()


def plan_of(rows: DataFrame) -> str:
    """Return the ``explain("formatted")`` plan. Unlike capturing stdout, this is thread-safe."""
    sql_utils = rows.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(rows._jdf.queryExecution(), "formatted")


@contextmanager
def recorded_writes() -> Iterator[dict[str, DataFrame]]:
    """Record each DataFrame written as Parquet within the context, keyed by output path."""
    writes = {}
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str, **options) -> None:
        writes[path] = writer._df
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield writes


def list_scanned_files(dfs: Iterable[DataFrame], directory: str) -> list[str]:
    """List the files under ``directory`` scanned by any of the DataFrames."""
    local_path = directory.removeprefix("file:")
    return sorted(
        {file for df in dfs for file in df.inputFiles() if local_path in file}
    )


def assert_same_rows(actual, expected) -> None:
    """Assert multiset equality, treating NaNs as equal and tolerating float summation error."""
    actual_rows, expected_rows = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame | pa.Table)
            else sort_rows(rows)
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""
    assert actual.schema.names == expected.schema.names, actual.schema
    assert actual.schema.types == expected.schema.types, actual.schema
    assert_same_rows(actual, expected)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
