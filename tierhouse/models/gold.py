"""The gold layer: marts aggregated from the silver facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions import utc

PAGE_VIEW, PRODUCT_VIEW, ADD_TO_CART, PURCHASE = FUNNEL_STAGES = (
    "page_view",
    "product_view",
    "add_to_cart",
    "purchase",
)
UNKNOWN = "unknown"


def has_event_name(event_name: str) -> Column:
    """Return a predicate matching events with exactly this name."""
    return F.col("event_name") == event_name


def funnel_daily(events: DataFrame) -> DataFrame:
    """Compute exact session, user and event counts per UTC day and event name.

    Each event name is counted independently; funnel stage order is not enforced.
    """
    return events.groupBy(utc.day("event_ts").alias("event_date"), "event_name").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count("*").alias("event_count"),
    )


def sales_daily(orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue per UTC day and currency. Invalid timestamps get a null date."""
    return orders.groupBy(utc.day("order_ts").alias("order_date"), "currency").agg(
        F.count("*").alias("order_count"), F.sum("order_total").alias("revenue")
    )


def product_popularity(events: DataFrame, weight: Column | None = None) -> DataFrame:
    """Count views and purchases per product, grouping events with no product under 'unknown'.

    A ``weight`` of -1 retracts an event. ``_events`` counts all of a product's events, so an
    incremental update can tell a product with no views or purchases from one with no events left.
    """
    weight = F.lit(1) if weight is None else weight
    product_id = F.coalesce(F.nullif("product_id", F.lit("")), F.lit(UNKNOWN))
    return events.groupBy(product_id.alias("product_id")).agg(
        F.sum(F.when(has_event_name(PRODUCT_VIEW), weight).otherwise(0)).alias(
            "product_views"
        ),
        F.sum(F.when(has_event_name(PURCHASE), weight).otherwise(0)).alias("purchases"),
        F.sum(weight).alias("_events"),
    )
