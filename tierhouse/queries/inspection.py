"""Queries for spot-checking each layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.analytics import inspection
from tierhouse.models import silver
from tierhouse.queries.tiers import load_tiers
from tierhouse.sources.schemas import EVENTS


def inspect_bronze_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently landed raw events."""
    return inspection.latest_landed_events(load_tiers(spark, data_dir).landed(EVENTS))


def inspect_silver_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently ingested silver events, with product and revenue."""
    latest_df = inspection.latest_ingested_events(
        load_tiers(spark, data_dir).unparsed_events()
    )
    return inspection.latest_events(silver.with_properties(latest_df))


def inspect_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in bronze and in silver."""
    tables = load_tiers(spark, data_dir)
    return inspection.layer_counts(tables.landed(EVENTS), tables.unparsed_events())


def inspect_funnel_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty latest rows of the funnel mart."""
    return inspection.latest_funnel(load_tiers(spark, data_dir).funnel())


def inspect_sales_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty latest rows of the sales mart."""
    return inspection.latest_sales(load_tiers(spark, data_dir).sales())


def inspect_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most viewed products."""
    return inspection.popular_products(load_tiers(spark, data_dir).popularity())
