"""Session reports, built from events whose ``session_id`` is neither null nor empty.

Events in a session are ordered by ``event_ts``, then ``event_id``. The first and last events are
the min and max of a struct of those columns. Spark pre-aggregates these, so no session is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions import utc
from tierhouse.functions.text import is_non_empty
from tierhouse.models.gold import (
    ADD_TO_CART,
    FUNNEL_STAGES,
    PAGE_VIEW,
    PRODUCT_VIEW,
    PURCHASE,
    has_event_name,
)
from tierhouse.operators.skew import with_group_aggregates

EVENT_ORDER = ("event_ts", "event_id")


def filter_session_events(events: DataFrame) -> DataFrame:
    """Return the events that have a non-empty ``session_id``."""
    return events.filter(is_non_empty("session_id"))


def event_position_if(condition: Column, *extra_columns: str) -> Column:
    """Return a struct of the event's sort key and ``extra_columns`` if ``condition``, else null."""
    return F.when(condition, F.struct(*EVENT_ORDER, *extra_columns))


def summary(events: DataFrame) -> DataFrame:
    """Summarize each session's time range, last known user, entry and exit pages, and purchases."""
    user_event = event_position_if(is_non_empty("user_id"), "user_id")
    page_event = event_position_if(is_non_empty("page_path"), "page_path")
    return (
        filter_session_events(events)
        .groupBy("session_id")
        .agg(
            F.max(user_event)["user_id"].alias("user_id"),
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("ended_at"),
            F.count("*").alias("event_count"),
            F.min(page_event)["page_path"].alias("entry_page"),
            F.max(page_event)["page_path"].alias("exit_page"),
            F.count_if(has_event_name(PURCHASE)).alias("purchases"),
            F.sum(
                F.when(has_event_name(PURCHASE), F.col("revenue")).otherwise(0.0)
            ).alias("revenue"),
        )
    )


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that reach page, product, cart and purchase in order, by start date.

    The funnel is matched from both ends: the first product view after the first page view must
    precede the last add-to-cart before the last purchase.
    """
    session_events = filter_session_events(events).select(
        "session_id", *EVENT_ORDER, "event_name"
    )
    funnel_bounds = {
        "first_page": F.min(event_position_if(has_event_name(PAGE_VIEW))),
        "last_purchase": F.max(event_position_if(has_event_name(PURCHASE))),
    }
    events_with_bounds = with_group_aggregates(
        session_events, ["session_id"], funnel_bounds
    )
    position = F.struct(*EVENT_ORDER)
    is_cart_add = has_event_name(ADD_TO_CART)
    sessions = events_with_bounds.groupBy("session_id").agg(
        F.min("event_ts").alias("started_at"),
        F.min("first_page").alias("page"),
        F.min(
            event_position_if(
                has_event_name(PRODUCT_VIEW) & (position > F.col("first_page"))
            )
        ).alias("product"),
        F.max(event_position_if(is_cart_add)).alias("cart"),
        F.max(
            event_position_if(is_cart_add & (position < F.col("last_purchase")))
        ).alias("paid_cart"),
    )
    return sessions.groupBy(utc.day("started_at").alias("start_date")).agg(
        F.count("*").alias("sessions"),
        F.count("page").alias("reached_page"),
        F.count("product").alias("reached_product"),
        F.count_if(F.col("product") < F.col("cart")).alias("reached_cart"),
        F.count_if(F.col("product") < F.col("paid_cart")).alias("reached_purchase"),
    )


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Return each session's cart products with no purchase at or after their last add-to-cart."""
    return (
        filter_session_events(events)
        .filter(
            F.col("event_name").isin(ADD_TO_CART, PURCHASE) & is_non_empty("product_id")
        )
        .groupBy("session_id", "product_id")
        .agg(
            F.count_if(has_event_name(ADD_TO_CART)).alias("cart_adds"),
            F.max(event_position_if(has_event_name(ADD_TO_CART), "user_id")).alias(
                "added"
            ),
            F.max(F.when(has_event_name(PURCHASE), F.col("event_ts"))).alias(
                "bought_at"
            ),
        )
        .filter(
            F.col("bought_at").isNull() | (F.col("bought_at") < F.col("added.event_ts"))
        )
        .select(
            "session_id",
            "product_id",
            "added.user_id",
            "cart_adds",
            F.col("added.event_ts").alias("last_added_at"),
        )
    )


def daily_conversion(funnel_daily: DataFrame) -> DataFrame:
    """Pivot the funnel mart's session counts by stage and add conversion rates between stages."""
    stages = zip(("page", "product", "cart", "purchase"), FUNNEL_STAGES)
    stage_counts = (
        F.sum(F.when(has_event_name(name), F.col("sessions")).otherwise(0)).alias(
            f"{stage}_sessions"
        )
        for stage, name in stages
    )
    return (
        funnel_daily.groupBy("event_date")
        .agg(*stage_counts)
        .withColumn("cart_rate", F.try_divide("cart_sessions", "product_sessions"))
        .withColumn("purchase_rate", F.try_divide("purchase_sessions", "cart_sessions"))
    )
