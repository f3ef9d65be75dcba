"""Reports and models on orders and customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierhouse.analytics import customers, estimates, sales
from tierhouse.learning.segments import segment_buyers
from tierhouse.queries.inputs import LAST_CLOSE_DATE
from tierhouse.queries.tiers import load_tiers
from tierhouse.sources.schemas import CUSTOMERS_RAW, ORDERS_RAW


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by customer country."""
    tables = load_tiers(spark, data_dir)
    return sales.by_country(tables.orders(), tables.customers())


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and distinct buyers per currency by day, week, month and overall."""
    return sales.rollup_by_period(load_tiers(spark, data_dir).orders())


def sales_moving_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with trailing-week, month-to-date and prior-week figures."""
    return sales.moving_totals(load_tiers(spark, data_dir).sales())


def sales_restatement(
    spark: SparkSession, data_dir: str, closed_on: date = LAST_CLOSE_DATE
) -> DataFrame:
    """Compare daily sales as reported at a period close with current figures for the same days."""
    return sales.restatement(load_tiers(spark, data_dir).landed(ORDERS_RAW), closed_on)


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of order totals per month and currency."""
    return estimates.order_total_quantiles(load_tiers(spark, data_dir).orders())


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's attributes."""
    return customers.build_scd2_history(
        load_tiers(spark, data_dir).landed(CUSTOMERS_RAW)
    )


def customer_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's email and country as of the order time."""
    tables = load_tiers(spark, data_dir)
    orders_df = tables.for_rereading(
        tables.orders(), "order_id", "customer_id", "order_ts"
    )
    return customers.join_as_of_order_time(
        orders_df, customers.build_scd2_history(tables.landed(CUSTOMERS_RAW))
    )


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders per customer and currency, including customers with no orders."""
    tables = load_tiers(spark, data_dir)
    return customers.order_summary(tables.customers(), tables.orders())


def signup_cohort_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly signup cohort who order in the months that follow."""
    tables = load_tiers(spark, data_dir)
    return customers.signup_cohorts(tables.customers(), tables.orders())


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 7, 1)
) -> DataFrame:
    """Cluster buyers into five segments by recency, tenure and order count."""
    return segment_buyers(load_tiers(spark, data_dir).orders(), as_of)
