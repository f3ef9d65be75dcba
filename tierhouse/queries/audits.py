"""Data quality audits of the raw data and its type conversions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierhouse.analytics import audits, parsing
from tierhouse.plans import shop
from tierhouse.queries.tiers import load_tiers
from tierhouse.sources.schemas import (
    CUSTOMERS_RAW,
    EVENTS,
    FCT_EVENTS,
    FUNNEL_DAILY,
    LANDING_TABLES,
    ORDERS_RAW,
    TableSpec,
)


def parse_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw id is parsed and which default to key 0."""
    tables = load_tiers(spark, data_dir)
    return parsing.profile_ids(tables.landed(CUSTOMERS_RAW), tables.landed(ORDERS_RAW))


def parse_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw email, country and currency is normalized and which remain padded."""
    tables = load_tiers(spark, data_dir)
    return parsing.profile_text_fields(
        tables.landed(CUSTOMERS_RAW), tables.landed(ORDERS_RAW)
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw order total is parsed and which silently default to 0."""
    return parsing.profile_amounts(load_tiers(spark, data_dir).landed(ORDERS_RAW))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw signup date is parsed."""
    return parsing.profile_dates(load_tiers(spark, data_dir).landed(CUSTOMERS_RAW))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw timestamp is parsed using the five formats that silver supports."""
    tables = load_tiers(spark, data_dir)
    return parsing.profile_timestamps(
        tables.landed(CUSTOMERS_RAW), tables.landed(ORDERS_RAW)
    )


def parse_timestamps_free_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw timestamp is parsed when any common format is allowed."""
    tables = load_tiers(spark, data_dir)
    return parsing.profile_free_form_timestamps(
        tables.landed(CUSTOMERS_RAW), tables.landed(ORDERS_RAW)
    )


def parse_event_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product, page and revenue from each properties string."""
    return parsing.profile_event_properties(load_tiers(spark, data_dir).landed(EVENTS))


def dq_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw keys in each landing table."""
    return audits.find_duplicate_keys(_load_landing_tables(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, unparseable values, new keys and still-current keys of each batch load."""
    return audits.summarize_loads(
        _load_landing_tables(spark, data_dir, [CUSTOMERS_RAW, ORDERS_RAW])
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze string column: nulls, empties, padding, distinct values and length."""
    return audits.profile_text_columns(_load_landing_tables(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily event counts across bronze, silver and gold, each read from its own table."""
    warehouse = load_tiers(spark, data_dir).warehouse_with(
        shop.FCT_EVENTS, shop.FUNNEL_DAILY
    )
    layers = (warehouse[table].read() for table in (EVENTS, FCT_EVENTS, FUNNEL_DAILY))
    return audits.reconcile(*layers)


def event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered events: retries, actual corrections and ties."""
    return audits.find_redelivered_events(load_tiers(spark, data_dir).landed(EVENTS))


def ingest_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event ingestion lag per day and route."""
    return audits.ingest_lag(load_tiers(spark, data_dir).landed(EVENTS))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ingestion route's latest delivery and longest gap between deliveries."""
    return audits.freshness(_load_landing_tables(spark, data_dir))


def conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable values that became 0 or null in current customers and orders."""
    tables = load_tiers(spark, data_dir)
    return audits.conversion_losses(tables.customers(), tables.orders())


def property_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types found in event properties."""
    return audits.profile_property_keys(load_tiers(spark, data_dir).landed(EVENTS))


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current orders that do not reference a valid customer."""
    tables = load_tiers(spark, data_dir)
    return audits.find_orphan_orders(tables.orders(), tables.customers())


def _load_landing_tables(
    spark: SparkSession, data_dir: str, wanted: Sequence[TableSpec] = LANDING_TABLES
) -> audits.LandingTables:
    tables = load_tiers(spark, data_dir)
    return {table: tables.landed(table) for table in wanted}
