"""Data quality checks, declared per column and evaluated together in one Spark action."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.frames import union_all
from tierhouse.operators.joins import filter_possible_duplicates


class Check(NamedTuple):
    """A check on one column. ``offenders`` maps a DataFrame to one row per violation."""

    column: str
    test: str
    offenders: Callable[[DataFrame], DataFrame]

    def __str__(self) -> str:
        return f"{self.test}({self.column})"


class CheckResults(NamedTuple):
    """A table's row count and the failure count for each check."""

    row_count: int | None
    failures: dict[Check, int]

    @property
    def failed(self) -> list[Check]:
        return [check for check, count in self.failures.items() if count]


def not_null(column: str) -> Check:
    """Build a check that fails once per null value. Parquet null counts allow data skipping."""
    return Check(column, "not_null", lambda df: df.filter(F.col(column).isNull()))


def unique(column: str) -> Check:
    """Build a check that fails once per non-null value that appears in multiple rows."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        values = df.select(column).dropna()
        # Prefilter strings by their much smaller hashes, so only candidates are shuffled in full.
        if values.dtypes[0][1] == "string":
            values = filter_possible_duplicates(values, values.columns[0])
        value_counts = values.groupBy(*values.columns).agg(F.count("*").alias("_rows"))
        return value_counts.filter(F.col("_rows") > 1)

    return Check(column, "unique", find_duplicates)


def evaluate_checks(df: DataFrame, checks: Sequence[Check]) -> CheckResults:
    """Count the rows and each check's failures. Only the checked columns are read."""
    return count_failures(df, {check: check.offenders(df) for check in checks})


def count_failures(
    df: DataFrame, violations: Mapping[Check, DataFrame]
) -> CheckResults:
    """Count the rows and each check's violations in one action."""
    frames = [df, *violations.values()]
    tagged = union_all(
        frame.select(F.lit(tag).alias("tag")) for tag, frame in enumerate(frames)
    )
    counts = dict(tagged.groupBy("tag").count().collect())
    row_count, *failure_counts = (counts.get(tag, 0) for tag in range(len(frames)))
    return CheckResults(row_count, dict(zip(violations, failure_counts)))
