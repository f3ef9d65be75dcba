"""Test that sketches stay within their error bounds, even on inputs too large for exact results."""

from __future__ import annotations

from collections import defaultdict
from math import ceil, floor, isfinite

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import data_dir, collect_sorted_rows, run_reference_sql
from tierhouse.analytics import estimates
from tierhouse.models import gold
from tierhouse.queries import behaviour


def assert_close(estimated, exact, key_length: int) -> None:
    """Assert that keys and event counts match exactly and distinct counts are within tolerance.

    Each row holds ``key_length`` key columns, two distinct counts and an event count.
    """
    actual = collect_sorted_rows(estimated)
    expected = collect_sorted_rows(exact)
    assert [(*row[:key_length], row[-1]) for row in actual] == [
        (*row[:key_length], row[-1]) for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected):
        for estimate, count in zip(
            actual_row[key_length:-1], expected_row[key_length:-1]
        ):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


@pytest.mark.parametrize("inputs", ["sample", "awkward"])
def test_distinct_counts_by_day_and_by_period(spark, tmp_path, inputs):
    input_dir = (
        data_dir("sf0.1")
        if inputs == "sample"
        else awkward.write_inputs(tmp_path, seed=3)
    )
    funnel_df = behaviour.approx_funnel_daily(spark, input_dir)
    assert_close(
        funnel_df, run_reference_sql(input_dir, "gold_funnel_daily"), key_length=2
    )
    periods_df = behaviour.approx_users_by_period(spark, input_dir)
    assert_close(
        periods_df, run_reference_sql(input_dir, "exact_users_by_period"), key_length=3
    )


def test_million_user_sketch_is_compact_and_accurate(spark):
    events_df = spark.range(1_000_000).selectExpr(
        "timestamp_seconds(0) AS event_ts",
        "'x' AS event_name",
        "string(id) AS user_id",
        "string(id % 40000) AS session_id",
    )
    sketches_df = estimates.audience_sketches(events_df)
    assert len(sketches_df.first()["users"]) < 17_000
    assert_close(
        estimates.funnel_daily(sketches_df), gold.funnel_daily(events_df), key_length=2
    )


def test_estimates_are_independent_of_partitioning_and_row_order(spark):
    events_df = spark.range(20_000).selectExpr(
        "timestamp_seconds(0) AS event_ts",
        "'x' AS event_name",
        "string(id) AS user_id",
        "string(id % 3000) AS session_id",
    )
    input_dfs = (
        events_df.coalesce(1),
        events_df.repartition(50),
        events_df.sort(F.desc("user_id")),
    )
    funnel_dfs = (
        estimates.funnel_daily(estimates.audience_sketches(df)) for df in input_dfs
    )
    assert len({funnel_df.first() for funnel_df in funnel_dfs}) == 1


def test_quantile_rank_error_is_within_half_a_percent(spark):
    non_finite_expr = "double(elt(int(id % 3 + 1), 'nan', 'inf', '-inf'))"
    orders_df = spark.range(100_000).selectExpr(
        "if(id % 7 = 0, NULL, timestamp_seconds(0)) AS order_ts",
        "string(floor(log10(id + 1))) AS currency",
        f"if(id % 50 = 0, {non_finite_expr}, hash(id)) AS order_total",
    )
    totals = defaultdict(list)
    for order_ts, currency, total in collect_sorted_rows(orders_df):
        if isfinite(total):
            totals[order_ts and order_ts.date(), currency].append(total)
    actual = collect_sorted_rows(estimates.order_total_quantiles(orders_df))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(values) for key, values in totals.items()
    }
    for month, currency, count, *quantiles in actual:
        sorted_totals = sorted(totals[month, currency])
        for probability, estimate in zip(estimates.QUANTILES.values(), quantiles):
            min_rank = floor((probability - 0.005) * count)
            max_rank = ceil((probability + 0.005) * count) + 1
            assert (
                sorted_totals[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_totals[min(max_rank, count) - 1]
            )


@pytest.mark.parametrize("views", [900, 600_000])
def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark, views):
    events_df = spark.range(views).selectExpr(
        "'product_view' AS event_name",
        "string(if(id % 2 = 0, -id, floor(exp(pmod(hash(id), 10000) / 1500)))) AS product_id",
    )
    counts_df = events_df.groupBy("product_id").count()
    eligible_counts = dict(counts_df.filter(F.col("count") >= 0.001 * views).collect())
    actual = {
        product: rest
        for product, *rest in estimates.frequent_products(events_df).collect()
    }
    assert {
        product for product, n in eligible_counts.items() if n >= 0.002 * views
    } <= set(actual)
    for product, (estimate, total) in actual.items():
        assert (
            abs(estimate - eligible_counts[product]) <= views // 1000 and total == views
        )
