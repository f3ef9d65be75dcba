"""Product reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.analytics.sessions import filter_session_events, event_position_if
from tierhouse.functions import utc
from tierhouse.functions.text import is_non_empty
from tierhouse.models.gold import ADD_TO_CART, PRODUCT_VIEW, PURCHASE, has_event_name
from tierhouse.operators.cooccurrence import top_cooccurring_items
from tierhouse.operators.frames import alias_columns, union_all
from tierhouse.operators.latest import top_n_per_key
from tierhouse.operators.sequences import with_lag_or_lead


def best_sellers_daily(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's most purchased products, breaking ties by most views, then lowest ID."""
    metrics = {
        "purchases": F.count_if(has_event_name(PURCHASE)),
        "cart_adds": F.count_if(has_event_name(ADD_TO_CART)),
        "product_views": F.count_if(has_event_name(PRODUCT_VIEW)),
        "revenue": F.sum(F.when(has_event_name(PURCHASE), F.col("revenue"))),
    }
    daily_sales = (
        events.filter(F.col("event_name").isin(PRODUCT_VIEW, ADD_TO_CART, PURCHASE))
        .filter(is_non_empty("product_id"))
        .groupBy(utc.day("event_ts").alias("event_date"), "product_id")
        .agg(*alias_columns(metrics))
        .filter(F.col("purchases") > 0)
    )
    order_by = [F.desc("purchases"), F.desc("product_views"), "product_id"]
    ranked = top_n_per_key(daily_sales, ["event_date"], order_by, top_n, "sales_rank")
    return ranked.select("event_date", "sales_rank", "product_id", *metrics)


def last_view_before_purchase(events: DataFrame) -> DataFrame:
    """Match each purchase to the user's latest view of that product at or before it, if any.

    Views and purchases are scanned as one ordered sequence, which avoids joining them.
    """
    has_keys = F.coalesce(is_non_empty("user_id"), F.lit(False)) & is_non_empty(
        "product_id"
    )
    interactions = events.filter(
        F.col("event_name").isin(PRODUCT_VIEW, PURCHASE)
    ).select(
        "event_id",
        "user_id",
        "product_id",
        "event_ts",
        has_event_name(PURCHASE).alias("is_purchase"),
        event_position_if(has_event_name(PRODUCT_VIEW)).alias("own_view"),
    )
    keys = ["user_id", "product_id"]
    order_by = ["event_ts", "is_purchase", "event_id"]
    matched = with_lag_or_lead(
        interactions.filter(has_keys), keys, order_by, "own_view", "view"
    )
    return (
        union_all([matched, interactions.filter(~has_keys)])
        .filter("is_purchase")
        .select(
            "event_id",
            "user_id",
            "product_id",
            "event_ts",
            F.col("view.event_id").alias("view_event_id"),
            F.col("view.event_ts").alias("view_ts"),
            utc.millis_between("view.event_ts", "event_ts").alias("lag_ms"),
        )
    )


def viewed_together(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each product's top co-viewed products by session count, with no session length cap.

    ``confidence`` is the fraction of the product's sessions that also viewed the other product.
    """
    views = filter_session_events(events).filter(
        has_event_name(PRODUCT_VIEW) & is_non_empty("product_id")
    )
    basket_items = views.selectExpr("session_id AS basket", "product_id AS item")
    return top_cooccurring_items(basket_items, top_n).selectExpr(
        "item AS product_id",
        "rank AS pair_rank",
        "other AS other_product_id",
        "shared AS sessions",
        "shared / baskets AS confidence",
    )
