"""Queries that incrementally update stored silver and gold tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.analytics import changes
from tierhouse.functions import utc
from tierhouse.models import gold, silver
from tierhouse.plans import batch, shop
from tierhouse.plans.events import land_events
from tierhouse.plans.models import Model
from tierhouse.plans.refresh import refresh
from tierhouse.queries.inputs import LAST_CLOSE_DATE, InputTables
from tierhouse.queries.tiers import DerivedTiers
from tierhouse.sources.keyed import KeyedTable
from tierhouse.sources.messages import route_messages
from tierhouse.sources.schemas import EVENTS, FCT_EVENTS, FUNNEL_DAILY, LANDING_TABLES
from tierhouse.sources.warehouse import Warehouse


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, ingest all pending messages and deliveries, then merge them into all six tables."""
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.warehouse(*LANDING_TABLES)
    refresh(warehouse)
    land_events(warehouse, route_messages(inputs.messages()))
    with inputs.deliveries() as deliveries:
        batch.add(warehouse, deliveries)
    return refresh(warehouse, incremental=True).tables()


def merge_events_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending messages, merge them into the events fact table, and return the full table."""
    inputs = InputTables(spark, data_dir)
    warehouse = DerivedTiers(inputs).warehouse_with(shop.FCT_EVENTS)
    land_events(warehouse, route_messages(inputs.messages()))
    shop.FCT_EVENTS.catch_up(warehouse)
    return warehouse[FCT_EVENTS].read()


def merge_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order deliveries; return every order labelled inserted, updated or unchanged."""
    table = _merge_deliveries(InputTables(spark, data_dir), shop.FCT_ORDERS, "orders")
    return changes.with_change_type(table.read(), table.last_changes(), table.spec)


def merge_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer deliveries; return a change feed of new and modified customers only."""
    table = _merge_deliveries(
        InputTables(spark, data_dir), shop.DIM_CUSTOMER, "customers"
    )
    return changes.change_feed(table.last_changes(), table.spec)


def refresh_funnel_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending messages, recompute only the affected funnel dates, and return the diff."""
    inputs = InputTables(spark, data_dir)
    models = (shop.FCT_EVENTS, shop.FUNNEL_DAILY)
    warehouse = DerivedTiers(inputs).warehouse_with(*models)
    before_df = warehouse[FUNNEL_DAILY].read()
    land_events(warehouse, route_messages(inputs.messages()))
    for model in models:
        model.catch_up(warehouse)
    return changes.diff_versions(
        before_df, warehouse[FUNNEL_DAILY].read(), ["event_date", "event_name"]
    )


def backfill_funnel_month(
    spark: SparkSession,
    data_dir: str,
    year: int = 2025,
    month: int = 5,
    published_on: date = LAST_CLOSE_DATE,
) -> DataFrame:
    """Publish the funnel as of a past date, then backfill one month from current data."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    snapshot_df = inputs.landed(EVENTS).filter(
        F.col("ingest_ts") < utc.midnight(published_on)
    )
    warehouse[FUNNEL_DAILY].replace(
        gold.funnel_daily(silver.deduplicated_events(snapshot_df))
    )
    shop.FUNNEL_DAILY.backfill_month(
        warehouse, year, month, DerivedTiers(inputs).unparsed_events()
    )
    return warehouse[FUNNEL_DAILY].read()


def _merge_deliveries(inputs: InputTables, model: Model, dataset: str) -> KeyedTable:
    warehouse = DerivedTiers(inputs).warehouse_with(model)
    with inputs.deliveries(dataset) as deliveries:
        batch.add(warehouse, deliveries)
    model.catch_up(warehouse)
    return warehouse[model.table]
