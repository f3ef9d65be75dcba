"""Sales reports. Amounts are aggregated per currency and are not rounded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions import utc
from tierhouse.models import silver
from tierhouse.models.gold import UNKNOWN
from tierhouse.operators.latest import greatest_per_key


def by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate monthly orders, customers and revenue by country, defaulting to 'unknown'.

    Orders are pre-aggregated per customer so that guest accounts do not skew the dimension join.
    """
    has_customer_id = F.col("customer_id") != 0
    countries = customers.filter(has_customer_id).select("customer_id", "country_code")
    country = F.coalesce(F.nullif("country_code", F.lit("")), F.lit(UNKNOWN))
    return (
        orders.groupBy(
            "customer_id", utc.month("order_ts").alias("order_month"), "currency"
        )
        .agg(F.count("*").alias("orders"), F.sum("order_total").alias("total"))
        .join(countries, "customer_id", "left")
        .groupBy("order_month", country.alias("country_code"), "currency")
        .agg(
            F.sum("orders").alias("order_count"),
            F.count_if(has_customer_id).alias("customers"),
            F.sum("total").alias("revenue"),
        )
    )


def rollup_by_period(orders: DataFrame) -> DataFrame:
    """Roll up orders, exact distinct customers and revenue per currency.

    The output has four grains: day, week, month and total.
    """
    return (
        orders.withColumn("order_date", utc.day("order_ts"))
        .select(
            "currency", "customer_id", "order_total", utc.explode_periods("order_date")
        )
        .groupBy("grain", "period_start", "currency")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct(F.nullif("customer_id", F.lit(0))).alias("customers"),
            F.sum("order_total").alias("revenue"),
        )
    )


def moving_totals(sales_daily: DataFrame) -> DataFrame:
    """Compute rolling 7-day, month-to-date and same-day-last-week metrics from the sales mart.

    The windows run over the mart, which has one row per currency and calendar day.
    """
    epoch_day = F.unix_date("order_date")
    month = F.trunc("order_date", "month")
    currency_window = Window.partitionBy("currency").orderBy(epoch_day)
    mtd_window = Window.partitionBy("currency", month).orderBy(epoch_day)
    return sales_daily.filter(F.col("order_date").isNotNull()).select(
        "order_date",
        "currency",
        "revenue",
        F.sum("order_count")
        .over(currency_window.rangeBetween(-6, 0))
        .alias("orders_7d"),
        F.sum("revenue").over(currency_window.rangeBetween(-6, 0)).alias("revenue_7d"),
        F.sum("revenue").over(mtd_window).alias("revenue_mtd"),
        F.first("revenue")
        .over(currency_window.rangeBetween(-7, -7))
        .alias("revenue_week_before"),
    )


def restatement(orders_raw: DataFrame, closed_on: date) -> DataFrame:
    """Compare reported and restated daily sales for the dates before ``closed_on``.

    A single shuffle selects both versions of each order: the latest loaded before ``closed_on``
    began (reported) and the latest overall (restated).
    """
    rank = F.col(silver.RANK)
    versions = silver.ORDERS.landed_versions(orders_raw).select(
        "order_id",
        F.when(rank["loaded_at"] < utc.midnight(closed_on), rank).alias("reported"),
        rank.alias("restated"),
    )
    sides = ["reported", "restated"]
    latest_versions = greatest_per_key(versions, ["order_id"])
    unpivoted_versions = latest_versions.unpivot("order_id", sides, "side", silver.RANK)
    aggregates = []
    for side in sides:
        is_side = F.col("side") == side
        aggregates.append(F.count_if(is_side).alias(f"{side}_orders"))
        revenue = F.when(is_side, F.col("order_total")).otherwise(0.0)
        aggregates.append(F.sum(revenue).alias(f"{side}_revenue"))
    return (
        silver.ORDERS.conform(unpivoted_versions)
        .groupBy(utc.day("order_ts").alias("order_date"), "currency")
        .agg(*aggregates)
        .filter(F.col("order_date") < closed_on)
    )
