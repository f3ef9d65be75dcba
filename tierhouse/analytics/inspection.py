"""Preview queries for checking data in each layer. Each limit runs as a per-task top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.frames import union_all


def latest_landed_events(landed: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently ingested raw events, including duplicates."""
    columns = ("event_ts", "event_name", "user_id", "properties")
    return (
        landed.orderBy(*map(F.desc, ("ingest_ts", *columns)))
        .limit(limit)
        .select(*columns)
    )


def latest_ingested_events(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return all columns of the latest ingested events; a corrected old event counts as recent."""
    return events.orderBy(F.desc("ingest_ts"), F.desc("event_id")).limit(limit)


def latest_events(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the timestamp, name, product and revenue from :func:`latest_ingested_events`."""
    return latest_ingested_events(events, limit).select(
        "event_ts", "event_name", "product_id", "revenue"
    )


def layer_counts(landed: DataFrame, events: DataFrame) -> DataFrame:
    """Return a single row with the bronze and silver event counts."""
    layers = {"bronze_events": landed, "silver_events": events}
    counts = union_all(df.agg(F.count("*").alias(name)) for name, df in layers.items())
    return counts.agg(*(F.max(name).alias(name) for name in layers))


def latest_funnel(funnel: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest rows of the funnel mart."""
    return funnel.orderBy(F.desc("event_date"), "event_name").limit(limit)


def latest_sales(sales: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest rows of the sales mart, with null dates last."""
    return sales.orderBy(F.desc("order_date"), "currency").limit(limit)


def popular_products(popularity: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most viewed products in the product mart."""
    most_viewed = popularity.orderBy(F.desc("product_views"), "product_id").limit(limit)
    return most_viewed.select("product_id", "product_views", "purchases")
