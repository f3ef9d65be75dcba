"""Customer reports.

A guest account can hold a large share of all orders. To avoid skew, orders are aggregated per
customer or salted before they are joined to the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions import utc
from tierhouse.models import silver
from tierhouse.operators.joins import salted_join
from tierhouse.operators.latest import greatest_per_key

TRACKED_ATTRIBUTES = ("email", "country_code", "created_at", "signup_date")


def build_scd2_history(customers_raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's conformed attributes.

    A version is valid from its first load until the next version's; absence from a load does not
    close it. Deduplicating by customer and load first bounds the window by the number of loads.
    """
    versions = silver.CUSTOMERS.landed_versions(customers_raw)
    dated = versions.withColumn("valid_from", F.col(silver.RANK)["loaded_at"])
    deduplicated = silver.CUSTOMERS.conform(
        greatest_per_key(dated, ["customer_id", "valid_from"])
    )
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    attrs = F.struct(*TRACKED_ATTRIBUTES)
    return (
        deduplicated.withColumn(
            "is_unchanged", attrs.eqNullSafe(F.lag(attrs).over(window))
        )
        .filter(~F.col("is_unchanged"))
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(
            "customer_id", "valid_from", "valid_to", "is_current", *TRACKED_ATTRIBUTES
        )
    )


def join_as_of_order_time(orders: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Add the customer's email and country as of order time, from :func:`build_scd2_history`.

    Both are null if the order has no timestamp, has no valid customer, or predates the first load.
    """
    version = F.struct("valid_from", "email", "country_code")
    # The array is bounded because a customer has at most one version per load.
    timelines = (
        customer_history.filter(F.col("customer_id") != 0)
        .groupBy("customer_id")
        .agg(F.collect_list(version).alias("periods"))
    )
    candidates = F.filter(
        "periods", lambda period: period["valid_from"] <= F.col("order_ts")
    )
    columns = ("order_id", "customer_id", "order_ts")
    return (
        salted_join(
            orders.select(*columns), timelines, ["customer_id"], "order_id", "left"
        )
        .withColumn("period", F.array_max(candidates))
        .select(*columns, "period.*")
    )


def order_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarize orders per valid customer and currency; customers with no orders get zeros."""
    per_currency = orders.groupBy("customer_id", "currency").agg(
        F.count("*").alias("order_count"),
        F.sum("order_total").alias("revenue"),
        F.min("order_ts").alias("first_order_ts"),
        F.max(F.struct("order_ts", "order_id")).alias("last"),
    )
    return (
        customers.filter(F.col("customer_id") != 0)
        .join(per_currency, "customer_id", "left")
        .select(
            "customer_id",
            "currency",
            "country_code",
            F.coalesce("order_count", F.lit(0)).alias("order_count"),
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
            "first_order_ts",
            F.col("last.order_ts").alias("last_order_ts"),
            F.col("last.order_id").alias("last_order_id"),
        )
    )


def signup_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count buyers and orders for each monthly signup cohort, by months since signup."""
    signed_up = customers.filter(
        (F.col("customer_id") != 0) & F.col("signup_date").isNotNull()
    )
    cohorts = signed_up.select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        orders.groupBy("customer_id", utc.month("order_ts").alias("order_month"))
        .count()
        .join(cohorts, "customer_id")
        .withColumn("months_since", utc.months_between("cohort_month", "order_month"))
        .filter(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("buyers"), F.sum("count").alias("order_count"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "buyers", "order_count")
        .withColumn("buyer_share", F.col("buyers") / F.col("cohort_size"))
    )
