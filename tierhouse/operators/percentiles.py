"""Exact percentiles for groups of any size, without a full sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.operators.joins import bloom_filter_matches
from tierhouse.sources.scratch import materialize

BUCKET_BITS = 18


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per key with a column for each named percentile of the bigint ``value_col``.

    Uses the nearest-rank method: percentile p of n values is at 1-based rank ceil(n * p / 100).
    Keys and values must not be null.

    The first pass builds a histogram with buckets of ``2 ** BUCKET_BITS`` consecutive integers to
    locate the bucket containing each rank. The second pass counts individual values in those
    buckets only. Both passes shuffle only counts, and no window processes more than one row per
    bucket, or per integer within a bucket.
    """
    bucketed = df.select(
        *keys, value_col, F.shiftright(value_col, BUCKET_BITS).alias("_bucket")
    )
    window = Window.partitionBy(*keys)
    target_rank = F.call_function(
        "div", F.col("_total") * F.col("_percent") + 99, F.lit(100)
    )
    target_buckets = materialize(
        bucketed.groupBy(*keys, "_bucket")
        .count()
        .withColumn("_total", F.sum("count").over(window))
        .withColumn(
            "_below", F.sum("count").over(window.orderBy("_bucket")) - F.col("count")
        )
        .withColumn("_percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("_position", target_rank - F.col("_below"))
        .filter(F.col("_position").between(1, F.col("count")))
        .select(*keys, "_bucket", "_percent", "_position")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "_percent").orderBy(value_col)
    )

    def percentile(percent: int) -> Column:
        reaches_rank = (F.col("_percent") == percent) & (
            F.col("_reached") >= F.col("_position")
        )
        return F.min(F.when(reaches_rank, F.col(value_col)))

    return (
        bloom_filter_matches(bucketed, target_buckets, [*keys, "_bucket"])
        .groupBy(*bucketed.columns)
        .count()
        .join(target_buckets, [*keys, "_bucket"])
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(
            *(percentile(percent).alias(name) for name, percent in percentiles.items())
        )
    )
