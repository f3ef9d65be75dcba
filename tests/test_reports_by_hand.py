"""Test reports on small synthetic inputs against manually calculated results."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import create_arrow_table, assert_same_rows, at
from tierhouse.queries.inputs import INPUT_COLUMNS
from tierhouse.queries.registry import QUERIES

MARCH, APRIL, MAY, JUNE = (at(f"2025-0{month}-01") for month in (3, 4, 5, 6))


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, **rows_by_table):
        for table_name, columns in INPUT_COLUMNS.items():
            arrow_table = create_arrow_table(columns, rows_by_table.get(table_name, []))
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return QUERIES[name](spark, str(tmp_path))

    return run_report


def events(*event_specs: tuple) -> list[tuple]:
    """Build bronze event rows from ``(user_id, event_ts, name)``; names starting with / are page views."""
    rows = []
    for event_id, (user_id, event_ts, name) in enumerate(event_specs):
        name, properties = (
            ("page_view", f'{{"page":"{name}"}}') if name[0] == "/" else (name, "")
        )
        rows.append(
            (
                f"{event_id:03}",
                at(event_ts),
                name,
                user_id,
                user_id,
                properties,
                JUNE,
                "app",
                None,
            )
        )
    return rows


def make_session_events(user_id: str, *event_names: str) -> list[tuple]:
    return [
        (user_id, f"2025-05-01 10:{minute:02}", name)
        for minute, name in enumerate(event_names)
    ]


def make_customer_row(
    loaded_at, customer_id: str, email: str, created_at: str = "2025-03-01"
) -> tuple:
    return (
        f"c{loaded_at.month}",
        "c.csv",
        loaded_at,
        customer_id,
        email,
        "nl",
        created_at,
        "2025-03-01",
    )


def make_order_row(
    order_id: str,
    order_ts: str,
    total: str = "1",
    buyer: str = "1",
    currency: str = "EUR",
) -> tuple:
    return "o", "o.csv", JUNE, order_id, buyer, total, order_ts, currency


def test_funnel_stage_counts_only_after_all_previous_stages(report):
    event_specs = [
        *make_session_events(
            "all", "/", "search", "product_view", "add_to_cart", "purchase"
        ),
        *make_session_events(
            "early cart", "/", "add_to_cart", "product_view", "purchase"
        ),
        *make_session_events("no page", "product_view", "add_to_cart", "purchase"),
        *make_session_events("", "/"),
        ("overnight", "2025-04-30 23:59", "search"),
        ("overnight", "2025-05-01 00:01", "/"),
    ]
    assert_same_rows(
        report("session_ordered_funnel", bronze_events=events(*event_specs)),
        [(date(2025, 4, 30), 1, 1, 0, 0, 0), (date(2025, 5, 1), 3, 2, 2, 1, 1)],
    )


def test_users_expire_from_rolling_windows_after_7_and_30_days(report):
    active_days = [("a", 1), ("b", 7), ("b", 8), ("c", 30), ("c", 31), (None, 15)]
    event_rows = events(
        *((user_id, f"2025-05-{day:02}", "/") for user_id, day in active_days)
    )
    counts_by_day = {
        1: (1, 1, 1, 1),
        7: (1, 1, 2, 2),
        8: (0, 1, 1, 2),
        30: (1, 1, 1, 3),
        31: (0, 1, 1, 2),
    }
    expected = [(date(2025, 5, day), *counts) for day, counts in counts_by_day.items()]
    assert_same_rows(report("active_users_rolling", bronze_events=event_rows), expected)


def test_gap_of_exactly_30_minutes_starts_new_visit(report):
    timestamps = "2025-05-01 23:50:00", "2025-05-02 00:19:59", "2025-05-02 00:49:59"
    event_rows = events(
        *(("a", ts, "/") for ts in timestamps), ("a", timestamps[2], "purchase")
    )
    first, second, third = map(at, timestamps)
    assert_same_rows(
        report("user_visits_by_gap", bronze_events=event_rows),
        [("a", 1, first, second, 2, 0), ("a", 2, third, third, 2, 1)],
    )


def test_purchase_probability_after_ten_transitions(report):
    event_specs = [
        *make_session_events("buys", "/a", "/b", "purchase", "/ignored"),
        *make_session_events("leaves at a", "/a"),
        *make_session_events("leaves at b", "/b"),
        *make_session_events("reloads", "/c", "/c", "purchase"),
    ]
    assert_same_rows(
        report("page_purchase_probability", bronze_events=events(*event_specs)),
        [("/a", 2, 0.25), ("/b", 2, 0.5), ("/c", 2, 1 - 0.5**10)],
    )


def test_customer_scd2_history_and_point_in_time_order_join(report):
    emails = {MARCH: "old", APRIL: "old", MAY: "new", JUNE: "old"}
    customers = [
        make_customer_row(loaded_at, "1", email) for loaded_at, email in emails.items()
    ]
    periods = [
        (MARCH, MAY, False, "old"),
        (MAY, JUNE, False, "new"),
        (JUNE, None, True, "old"),
    ]
    assert_same_rows(
        report("customer_history", customers_raw=customers * 2),
        [(1, *period, "NL", MARCH, date(2025, 3, 1)) for period in periods],
    )
    orders = [make_order_row("1", "2025-02-28"), make_order_row("2", "2025-05-01")]
    orders.append(make_order_row("3", "2025-04-01", buyer="9"))
    assert_same_rows(
        report("customer_at_order_time", customers_raw=customers, orders_raw=orders),
        [
            (1, 1, at("2025-02-28"), None, None, None),
            (2, 1, MAY, MAY, "new", "NL"),
            (3, 9, APRIL, None, None, None),
        ],
    )


def test_moving_totals_use_calendar_day_windows_per_currency(report):
    sales = {"2025-04-30": "1", "2025-05-01": "2", "2025-05-07": "4"}
    orders = [make_order_row(total, day, total) for day, total in sales.items()]
    orders.append(make_order_row("8", "2025-05-07", "8", currency="USD"))
    assert_same_rows(
        report("sales_moving_totals", orders_raw=orders),
        [
            (date(2025, 4, 30), "EUR", 1.0, 1, 1.0, 1.0, None),
            (date(2025, 5, 1), "EUR", 2.0, 2, 3.0, 2.0, None),
            (date(2025, 5, 7), "EUR", 4.0, 2, 6.0, 6.0, 1.0),
            (date(2025, 5, 7), "USD", 8.0, 1, 8.0, 8.0, None),
        ],
    )


def test_load_audit_distinguishes_new_keys_from_current_keys(report):
    first_load = [
        make_customer_row(MARCH, customer_id, "e")
        for customer_id in ("1", "01", "2", "x")
    ]
    second_load = [
        make_customer_row(APRIL, "2", "e", ""),
        make_customer_row(APRIL, "3", "e"),
    ]
    assert_same_rows(
        report("load_audit", customers_raw=first_load + second_load),
        [
            ("bronze.customers_raw", "c3", "c.csv", MARCH, 4, 1, 0, 2, 2, 1),
            ("bronze.customers_raw", "c4", "c.csv", APRIL, 2, 0, 1, 2, 1, 2),
        ],
    )


def test_source_freshness_reports_longest_gap_between_loads(report):
    customers = [
        make_customer_row(loaded_at, "1", "e")
        for loaded_at in (MARCH, APRIL, APRIL, MAY)
    ]
    assert_same_rows(
        report(
            "source_freshness",
            customers_raw=customers,
            orders_raw=[make_order_row("1", "")],
        ),
        [
            ("bronze.customers_raw", "csv", 4, MARCH, MAY, 31 * 24 * 60),
            ("bronze.orders_raw", "csv", 1, JUNE, JUNE, 0),
        ],
    )


def test_conversion_failures_include_only_current_rows(report):
    customers = [
        make_customer_row(MARCH, "1", "e", "mended later"),
        make_customer_row(APRIL, "1", "e"),
    ]
    orders = [make_order_row("x", "2025-05-01"), make_order_row("5", "soon", "1,50")]
    assert_same_rows(
        report("conversion_losses", customers_raw=customers, orders_raw=orders),
        [
            ("silver.fct_orders", 0, "order_id", "x", JUNE),
            ("silver.fct_orders", 5, "order_total", "1,50", JUNE),
            ("silver.fct_orders", 5, "order_ts", "soon", JUNE),
        ],
    )


def test_utc_offset_takes_precedence_over_time_zone_name(report):
    expected = {
        "10 Jun 2025 09:00:00 CEST +0200": at("2025-06-10 07:00"),
        "2025-01-10 09:00:00 EST-05:00": at("2025-01-10 14:00"),
        "2025-06-10 09:00:00 +0000 UTC": at("2025-06-10 09:00"),
        "2025-01-10T09:00:00+01:00[Europe/Paris]": at("2025-01-10 08:00"),
    }
    parsed_df = report(
        "parse_timestamps_free_form",
        orders_raw=[make_order_row("1", text) for text in expected],
    )
    assert_same_rows(parsed_df.select("raw_text", "parsed"), expected.items())
