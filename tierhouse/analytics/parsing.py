"""Profiles of how raw values are leniently parsed, including those silently coerced to 0 or null.

Values are aggregated first, so each distinct value is parsed once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions import conversions, text
from tierhouse.functions.free_form_time import free_form_time
from tierhouse.models.silver import with_properties
from tierhouse.operators.frames import alias_columns, union_all, with_pushdown_barrier


def profile_ids(customers_raw: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """Return each raw ID and its parsed key, by source column."""
    columns = {
        "customers_raw.customer_id": customers_raw.select("customer_id"),
        "orders_raw.order_id": orders_raw.select("order_id"),
        "orders_raw.customer_id": orders_raw.select("customer_id"),
    }
    parsed = conversions.id_or_null(F.col("raw_text"))
    return _build_conversion_report(
        _union_source_columns(columns),
        readable=parsed.isNotNull(),
        id=F.coalesce(parsed, F.lit(0)),
    )


def profile_text_fields(customers_raw: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """Return each raw email, country and currency with its normalized silver value.

    Silver trims only spaces. ``still_padded`` flags values that retain leading or trailing tabs or
    other whitespace, and therefore form a separate group in every report.
    """
    country_col = "customers_raw.country_code"
    columns = {
        "customers_raw.email": customers_raw.select("email"),
        country_col: customers_raw.select("country_code"),
        "orders_raw.currency": orders_raw.select("currency"),
    }
    trimmed = F.trim("raw_text")
    cleaned = F.when(
        F.col("source_column") == country_col, text.upper(trimmed)
    ).otherwise(trimmed)
    still_padded = text.strip(trimmed) != trimmed
    return _build_conversion_report(
        _union_source_columns(columns), cleaned=cleaned, still_padded=still_padded
    )


def profile_amounts(orders_raw: DataFrame) -> DataFrame:
    """Return each raw order total and its parsed amount."""
    parsed = conversions.amount_or_null(F.col("raw_text"))
    raw_values = orders_raw.select(F.col("order_total").alias("raw_text"))
    return _build_conversion_report(
        raw_values, readable=parsed.isNotNull(), amount=F.coalesce(parsed, F.lit(0.0))
    )


def profile_dates(customers_raw: DataFrame) -> DataFrame:
    """Return each raw signup date and its parsed date."""
    raw_values = customers_raw.select(F.col("signup_date").alias("raw_text"))
    return _build_conversion_report(
        raw_values, parsed=conversions.date_or_null(F.col("raw_text"))
    )


def profile_timestamps(customers_raw: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """Return each raw creation or order timestamp and its parsed silver value."""
    parsed = conversions.timestamp_or_null(F.col("raw_text"))
    return _build_conversion_report(
        _union_raw_timestamps(customers_raw, orders_raw), parsed=parsed
    )


def profile_free_form_timestamps(
    customers_raw: DataFrame, orders_raw: DataFrame
) -> DataFrame:
    """Return each raw timestamp with the best-effort parser's result and detected format."""
    counts = _build_conversion_report(_union_raw_timestamps(customers_raw, orders_raw))
    parsed = with_pushdown_barrier(counts, "read", free_form_time(F.col("raw_text")))
    return parsed.select("raw_text", "read.parsed", "read.notation", "row_count")


def profile_event_properties(landed: DataFrame) -> DataFrame:
    """Return each ``properties`` payload and the product, page and revenue that silver extracts."""
    return with_properties(
        _build_conversion_report(landed.select("properties"))
    ).select(
        "properties", "is_object", "product_id", "page_path", "revenue", "row_count"
    )


def _union_source_columns(columns: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(source), "*").toDF("source_column", "raw_text")
        for source, df in columns.items()
    )


def _union_raw_timestamps(customers_raw: DataFrame, orders_raw: DataFrame) -> DataFrame:
    return (
        customers_raw.select("created_at")
        .union(orders_raw.select("order_ts"))
        .toDF("raw_text")
    )


def _build_conversion_report(
    raw_values: DataFrame, **derived_cols: Column
) -> DataFrame:
    counts = raw_values.groupBy(*raw_values.columns).agg(
        F.count("*").alias("row_count")
    )
    return counts.select(*raw_values.columns, *alias_columns(derived_cols), "row_count")
