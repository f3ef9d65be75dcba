"""Ordered window operations that do not require all rows of a key in one task.

Data too large for one window partition is range-partitioned by key and sort order into evenly
sized slices. Each slice is processed independently, and one summary row per slice carries state
across boundaries. Boundaries adapt to the data, so even a burst of rows at one timestamp is split.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.operators.frames import create_local_df
from tierhouse.operators.skew import HotKeys, split_by_hot_keys
from tierhouse.sources.scratch import materialize

NUMBERS_PER_RUN = 10_000


def with_lag_or_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    name: str,
    following: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add column ``name`` with the previous non-null ``value_col`` for the same key.

    With ``following``, use the next non-null value instead. Equivalent to ``lag`` or ``lead``
    ignoring nulls, or to an as-of join when both sides are unioned. Keys must not be null, and
    ``order_by`` must be unique within a key. ``rows`` is read more than once.
    """
    direction, last_agg = (F.desc, F.min) if following else (F.asc, F.max)
    sort_order = [direction(column) for column in order_by]

    def last_non_null(
        column: str, partition_by: Sequence[str], ordering: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*ordering)
        return F.last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    regular_rows, hot_rows = split_by_hot_keys(rows, keys, hot)
    result = regular_rows.withColumn(name, last_non_null(value_col, keys, sort_order))
    if hot_rows is None:
        return result

    partitioned = _with_range_partition_id(hot_rows, [*keys, *sort_order])
    sortable_value = F.when(
        F.col(value_col).isNotNull(),
        F.struct(*order_by, F.col(value_col).alias("_value")),
    )
    # Safe to broadcast: at most one row per hot key plus one per slice.
    boundary_values = (
        partitioned.groupBy(*keys, "_slice")
        .agg(last_agg(sortable_value)["_value"].alias("_last"))
        .select(
            *keys, "_slice", last_non_null("_last", keys, ["_slice"]).alias("_carried")
        )
    )
    hot_result = (
        partitioned.withColumn(
            name, last_non_null(value_col, [*keys, "_slice"], sort_order)
        )
        .join(F.broadcast(boundary_values), [*keys, "_slice"])
        .withColumn(name, F.coalesce(name, "_carried"))
    )
    return result.unionByName(hot_result.drop("_slice", "_carried"))


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order_by``. Null keys are supported.

    Identical rows of a hot key are first collapsed into counts, so heavily duplicated rows are
    also distributed across tasks. ``rows`` is read more than once.
    """
    regular_rows, hot_rows = split_by_hot_keys(rows, keys)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    result = regular_rows.withColumn(name, row_number.cast("bigint"))
    if hot_rows is None:
        return result

    def sum_preceding(
        count_col: str, partition_by: Sequence[str], ordering: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*ordering)
        return F.zeroifnull(
            F.sum(count_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    row_counts = hot_rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    partitioned = _with_range_partition_id(row_counts, [*keys, *order_by]).withColumn(
        "_key", F.struct(*keys)
    )
    # Safe to broadcast: at most one row per hot key plus one per slice.
    partition_offsets = (
        partitioned.groupBy("_key", "_slice")
        .agg(F.sum("_copies").alias("_size"))
        .select(
            "_key",
            "_slice",
            sum_preceding("_size", ["_key"], ["_slice"]).alias("_carried"),
        )
    )
    with_local_offsets = partitioned.withColumn(
        "_within", sum_preceding("_copies", ["_key", "_slice"], order_by)
    )
    with_offsets = with_local_offsets.join(
        F.broadcast(partition_offsets), ["_key", "_slice"]
    )
    row_number = (F.col("_carried") + F.col("_within") + F.col("_copy")).alias(name)
    hot_result = explode_sequence(with_offsets, F.col("_copies"), "_copy").select(
        *rows.columns, row_number
    )
    return result.unionByName(hot_result)


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number by ``order_by``, without shuffling to a single partition."""
    partitioned = _with_range_partition_id(rows, order_by)
    partition_sizes = dict(sorted(partitioned.groupBy("_slice").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    offsets_df = create_local_df(
        rows.sparkSession, offsets, {"_slice": "int", "_before": "bigint"}
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_slice").orderBy(*order_by)
    )
    return (
        partitioned.join(F.broadcast(offsets_df), "_slice")
        .withColumn(name, F.col("_before") + local_row_number)
        .drop("_slice", "_before")
    )


def explode_sequence(rows: DataFrame, stop: Column, name: str) -> DataFrame:
    """Repeat each row for the numbers 1 through ``stop``, splitting long sequences across tasks."""
    chunk_start = F.col("_first")
    chunk_size = F.lit(NUMBERS_PER_RUN)
    return (
        rows.withColumn("_first", F.explode(F.sequence(F.lit(1), stop, chunk_size)))
        .repartition(*rows.columns, chunk_start)
        .withColumn(
            name,
            F.explode(
                F.sequence(chunk_start, F.least(chunk_start + chunk_size - 1, stop))
            ),
        )
        .drop("_first")
    )


def _with_range_partition_id(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``order_by`` and add ``_slice``, the partition ID, which follows that order.

    Range boundaries are resampled on every execution, so the result is materialized.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )
