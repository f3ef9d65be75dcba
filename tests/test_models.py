"""Test the silver and gold models on synthetic datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from math import nan

from tests.support import assert_same_rows, at, data_dir, create_df, plan_of
from tierhouse.models import gold, quality, silver
from tierhouse.queries.tiers import load_tiers
from tierhouse.sources import schemas

EARLY = at("2025-01-01 10:00")
LATE = at("2025-01-02 10:00")


def version(event_id: str, **overrides) -> dict:
    return {
        "event_id": event_id,
        "event_ts": EARLY,
        "event_name": "product_view",
        "properties": "",
        "ingest_ts": EARLY,
        "ingest_source": "app",
        **overrides,
    }


def current(spark, *versions: dict):
    return silver.current_events(create_df(spark, schemas.EVENTS.columns, versions))


def test_newer_version_overwrites_product_but_keeps_last_non_null_user(spark):
    events_df = current(
        spark,
        version("a", user_id="u", session_id="s", properties='{"product_id":"p"}'),
        version("a", ingest_ts=LATE, event_name="purchase"),
        version("b", user_id="u"),
        version("b", ingest_ts=LATE, user_id=""),
    )
    assert_same_rows(
        events_df.select(
            "event_id", "event_name", "user_id", "session_id", "product_id", "ingest_ts"
        ),
        [
            ("a", "purchase", "u", "s", "", LATE),
            ("b", "product_view", "", None, "", LATE),
        ],
    )


def test_ties_are_broken_by_content_independently_per_id_column(spark):
    events_df = current(
        spark,
        version("a", user_id="1", session_id="2"),
        version("a", user_id="2", session_id="1"),
        version("b", user_id="9", properties="～"),
        version("b", user_id="1", properties="\U0001f600"),
    )
    actual_df = events_df.select("event_id", "user_id", "session_id")
    assert_same_rows(actual_df, [("a", "2", "2"), ("b", "1", None)])


def test_latest_load_replaces_entire_row_and_invalid_ids_deduplicate_to_one_row(spark):
    raw_rows = [
        ("l1", "f", EARLY, "7", "old@x.test", "DE", "2025-01-01", "2025-01-01"),
        ("l2", "f", LATE, "007", " \tNew@x.test ", " us ", "soon", ""),
        ("l1", "f", EARLY, "#1", "", "", "", ""),
        ("l1", "f", EARLY, "NULL", "n@x.test", "", "2025-01-01 10:00:00", "2025-01-03"),
    ]
    customers_df = silver.current_customers(
        create_df(spark, schemas.CUSTOMERS_RAW.columns, raw_rows)
    )
    assert_same_rows(
        customers_df.select(*schemas.DIM_CUSTOMER.columns),
        [
            (7, "\tNew@x.test", "US", None, None),
            (0, "n@x.test", "", EARLY, date(2025, 1, 3)),
        ],
    )


def test_daily_sales_keep_null_dates_and_propagate_nan(spark):
    raw_rows = [
        ("1", "1", "10.5", "2025-01-01", " USD "),
        ("2", "1", "n/a", "01/01/2025", "USD"),
        ("3", "1", "inf", "", "usd"),
        ("4", "1", "-inf", "soon", "usd"),
    ]
    raw_orders_df = create_df(
        spark, schemas.ORDERS_RAW.columns, [("l", "f", EARLY, *row) for row in raw_rows]
    )
    assert_same_rows(
        gold.sales_daily(silver.current_orders(raw_orders_df)),
        [(date(2025, 1, 1), "USD", 2, 10.5), (None, "usd", 2, nan)],
    )


def test_event_marts_count_empty_ids_but_not_nulls(spark):
    events_df = current(
        spark,
        version("a", session_id=""),
        version("b", session_id="s", properties='{"product_id":"unknown"}'),
        version("c", event_name="add_to_cart", properties='{"product_id":"p"}'),
    )
    day = EARLY.date()
    expected_funnel = [(day, "product_view", 2, 0, 2), (day, "add_to_cart", 0, 0, 1)]
    assert_same_rows(gold.funnel_daily(events_df), expected_funnel)
    popularity_df = gold.product_popularity(events_df).select(
        *schemas.PRODUCT_POPULARITY.columns
    )
    assert_same_rows(popularity_df, [("unknown", 2, 0), ("p", 0, 0)])


def test_quality_checks_count_null_rows_and_duplicate_values(spark):
    df = create_df(
        spark, "id string", zip(["a", "a", "a", "", "", "b", None, None, None])
    )
    results = quality.evaluate_checks(
        df, [quality.not_null("id"), quality.unique("id")]
    )
    assert (results.row_count, *results.failures.values()) == (9, 3, 2)


def test_silver_events_use_one_shuffle_with_partial_aggregation_and_one_json_parse(
    spark,
):
    tables = load_tiers(spark, data_dir("sf0.001"))
    plan = plan_of(tables.events().filter("product_id != '' AND revenue > 0"))
    assert plan.count(") Exchange") == 1 and "partial_max" in plan
    assert plan.count("from_json(") == 1
    assert "_raw" not in plan
    assert "from_json" not in plan_of(tables.unparsed_events())
