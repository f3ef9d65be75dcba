"""Queries that build silver and gold tables, individually or in a refresh with quality tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.frames import create_local_df, union_all
from tierhouse.plans import shop
from tierhouse.plans.batch import run_batch
from tierhouse.plans.models import Model
from tierhouse.plans.parallel import run_in_parallel
from tierhouse.plans.refresh import refresh
from tierhouse.queries.inputs import InputTables
from tierhouse.queries.tiers import DerivedTiers
from tierhouse.sources.catalog import register_views
from tierhouse.sources.schemas import (
    CUSTOMERS_RAW,
    EVENTS,
    LANDING_TABLES,
    ORDERS_RAW,
    SALES_DAILY,
)
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming.realtime import start_realtime


def silver_fct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events fact table: the latest ingested row per event, with parsed properties."""
    return _publish_and_read(
        shop.FCT_EVENTS, InputTables(spark, data_dir).landed(EVENTS)
    )


def silver_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension: the latest loaded row per customer, typed and trimmed."""
    return _publish_and_read(
        shop.DIM_CUSTOMER, InputTables(spark, data_dir).landed(CUSTOMERS_RAW)
    )


def silver_fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders fact table: the latest loaded row per order, with typed columns."""
    return _publish_and_read(
        shop.FCT_ORDERS, InputTables(spark, data_dir).landed(ORDERS_RAW)
    )


def gold_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the funnel mart: exact session, user and event counts per day and event name."""
    return _publish_and_read(
        shop.FUNNEL_DAILY, DerivedTiers(InputTables(spark, data_dir)).unparsed_events()
    )


def gold_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales mart: orders and revenue per day and currency."""
    return _publish_and_read(
        shop.SALES_DAILY, DerivedTiers(InputTables(spark, data_dir)).orders()
    )


def gold_product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product mart: all-time views and purchases per product."""
    return _publish_and_read(
        shop.PRODUCT_POPULARITY, DerivedTiers(InputTables(spark, data_dir)).events()
    )


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and test all six tables; report the size, test results and status of each."""
    return refresh(InputTables(spark, data_dir).warehouse(*LANDING_TABLES)).tables()


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six tables and report every data quality test without stopping on failures."""
    return refresh(
        InputTables(spark, data_dir).warehouse(*LANDING_TABLES), gate=False
    ).tests()


def batch_csv_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch job on a populated warehouse and return the published sales mart."""
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.warehouse(*LANDING_TABLES)
    with inputs.deliveries() as deliveries:
        run_batch(warehouse, deliveries)
    return warehouse[SALES_DAILY].read()


def best_effort_times_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build shop and partner data through gold twice to compare default and lenient timestamps."""
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.warehouse(CUSTOMERS_RAW, ORDERS_RAW)
    warehouse[CUSTOMERS_RAW].adopt(inputs.path("partner_customers_raw"))
    warehouse[ORDERS_RAW].adopt(inputs.path("partner_orders_raw"))
    timestamp_columns = {
        shop.DIM_CUSTOMER.table: "created_at",
        shop.FCT_ORDERS.table: "order_ts",
    }

    def refresh_and_read_timestamps(models: Sequence[Model], alias: str) -> DataFrame:
        refresh(warehouse, models)
        return union_all(
            warehouse[table]
            .read()
            .select(F.lit(table.name), table.key, ts_col)
            .toDF(*join_keys, alias)
            for table, ts_col in timestamp_columns.items()
        )

    join_keys = ["table_name", "id"]
    default_df = refresh_and_read_timestamps(shop.CSV_MODELS, "default_ts")
    lenient_df = refresh_and_read_timestamps(
        shop.with_best_effort_times(shop.CSV_MODELS), "best_effort_ts"
    )
    return default_df.join(lenient_df, join_keys)


def sql_names_stay_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the SQL views from another session after a refresh, a stream and a reload."""
    inputs = InputTables(spark, data_dir)
    reader_session = spark.newSession()
    table_names = [
        table.name
        for table in (*LANDING_TABLES, *(model.table for model in shop.ALL_MODELS))
    ]
    warehouse = inputs.warehouse(*LANDING_TABLES)
    register_views(warehouse, table_names)

    def count_rows(table_name: str) -> int:
        return reader_session.sql(f"SELECT count(*) FROM {table_name}").first()[0]

    refresh(warehouse)
    counts = {"rows_start": run_in_parallel(reader_session, count_rows, table_names)}
    with inputs.stream("event_messages") as messages_df:
        start_realtime(warehouse, messages_df, interval=None).awaitTermination()
    counts["rows_realtime"] = run_in_parallel(reader_session, count_rows, table_names)
    with inputs.deliveries() as deliveries:
        run_batch(warehouse, deliveries)
    counts["rows_batch"] = run_in_parallel(reader_session, count_rows, table_names)
    columns = {"table_name": "string", **dict.fromkeys(counts, "bigint")}
    return create_local_df(spark, zip(table_names, *counts.values()), columns)


def _publish_and_read(model: Model, source_df: DataFrame) -> DataFrame:
    table = Warehouse.temporary(source_df.sparkSession)[model.table]
    table.replace(model.build(source_df))
    return table.read()
