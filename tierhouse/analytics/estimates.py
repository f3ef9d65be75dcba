"""Approximate reports that use fixed-size sketches to avoid the shuffle cost of exact results."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions import utc
from tierhouse.functions.text import is_non_empty
from tierhouse.models.gold import PRODUCT_VIEW, has_event_name

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_MERGE_GROUPS = 256


def audience_sketches(events: DataFrame) -> DataFrame:
    """Build mergeable user and session HLL sketches and count events, per day and event name."""

    def build_sketch(name: str) -> Column:
        # Hash first, because the sketch would skip empty strings, which are valid values here.
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), SKETCH_BITS
        )

    return events.groupBy(utc.day("event_ts").alias("event_date"), "event_name").agg(
        build_sketch("user_id").alias("users"),
        build_sketch("session_id").alias("sessions"),
        F.count("*").alias("event_count"),
    )


def funnel_daily(sketches: DataFrame) -> DataFrame:
    """Build the funnel mart with estimated sessions and users from :func:`audience_sketches`."""
    return sketches.select(
        "event_date",
        "event_name",
        _estimate_distinct_count("sessions").alias("sessions"),
        _estimate_distinct_count("users").alias("users"),
        "event_count",
    )


def audience_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`audience_sketches` to users and sessions by day, week, month and overall."""
    return (
        sketches.select("*", utc.explode_periods("event_date"))
        .groupBy("grain", "period_start", "event_name")
        .agg(
            _estimate_distinct_count(F.hll_union_agg("users")).alias("users"),
            _estimate_distinct_count(F.hll_union_agg("sessions")).alias("sessions"),
            F.sum("event_count").alias("event_count"),
        )
    )


def order_total_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of finite order totals per month and currency."""
    quantiles = F.percentile_approx(
        "order_total", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        # Spark orders NaN above infinity, so this filter excludes both.
        orders.filter(F.abs("order_total") < float("inf"))
        .groupBy(utc.month("order_ts").alias("order_month"), "currency")
        .agg(
            F.count("*").alias("order_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def frequent_products(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all products with at least ``min_share`` of views, and none with under half of that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total, here under
    a tenth of ``min_share``. Partial sketches are merged in two stages, so no task reads them all.
    """
    num_counters = F.lit(ceil(40 / min_share))
    top_k = F.lit(ceil(2 / min_share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("product_id"), num_counters
    )
    partial_sketches = (
        events.filter(has_event_name(PRODUCT_VIEW) & is_non_empty("product_id"))
        .withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("event_name", "group")
        .agg(sketch.alias("sketch"), F.count("*").alias("views"))
    )
    # Group by the single event name so that empty input yields no rows instead of an empty sketch.
    merged = partial_sketches.groupBy("event_name").agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("views").alias("total_views"),
    )
    top_products = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    return merged.select(
        top_products.alias("product_id", "product_views"), "total_views"
    ).filter(F.col("product_views") >= 0.75 * min_share * F.col("total_views"))


def _estimate_distinct_count(sketch: Column | str) -> Column:
    """Estimate cardinality. The self-union makes the estimate independent of input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
