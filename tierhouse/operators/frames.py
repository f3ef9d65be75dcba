"""Small helpers for building DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no Python worker."""
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def sum_by_key(key: str | Sequence[str], dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames of counts and sum every non-key column per key."""
    combined = union_all(dfs)
    keys = [key] if isinstance(key, str) else key
    return combined.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in combined.columns if c not in keys)
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its name, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression is not inlined into downstream filters.

    Spark pushes a filter through a projection by duplicating the projected expression, which
    would, for example, reparse a JSON string for every predicate on it. A generator blocks this,
    while filters on other columns are still pushed down and run first.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))
