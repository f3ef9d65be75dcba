"""Data quality audits for ingested data: duplicates, data loss, drift and latency."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions import json_text, utc
from tierhouse.functions.conversions import (
    amount_or_null,
    date_or_null,
    id_or_null,
    id_or_zero,
    timestamp_or_null,
)
from tierhouse.models.silver import RANK
from tierhouse.operators.frames import create_local_df, union_all
from tierhouse.operators.joins import lookup_join
from tierhouse.operators.percentiles import exact_percentiles
from tierhouse.sources.schemas import (
    CUSTOMERS_RAW,
    DIM_CUSTOMER,
    EVENTS,
    FCT_ORDERS,
    INGEST_TIME_COLUMNS,
    LINEAGE_COLUMNS,
    ORDERS_RAW,
    TableSpec,
)

LandingTables = Mapping[TableSpec, DataFrame]

LATE_AFTER_MILLIS = 300_000

_KEY_COLUMNS = {
    EVENTS: "event_id",
    CUSTOMERS_RAW: "customer_id",
    ORDERS_RAW: "order_id",
}
_RAW_TIME_COLUMNS = {CUSTOMERS_RAW: "created_at", ORDERS_RAW: "order_ts"}
_CONVERSIONS = {
    DIM_CUSTOMER: {
        "customer_id": id_or_null,
        "created_at": timestamp_or_null,
        "signup_date": date_or_null,
    },
    FCT_ORDERS: {
        "order_id": id_or_null,
        "customer_id": id_or_null,
        "order_total": amount_or_null,
        "order_ts": timestamp_or_null,
    },
}


def find_duplicate_keys(tables: LandingTables) -> DataFrame:
    """Return the duplicate raw keys in each landing table, which silver must deduplicate."""
    keys = union_all(
        df.select(
            F.lit(spec.name).alias("table_name"),
            F.col(_KEY_COLUMNS[spec]).alias("key_value"),
            F.col(INGEST_TIME_COLUMNS[spec]).alias("landed"),
        )
        for spec, df in tables.items()
    )
    return (
        keys.groupBy("table_name", "key_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("landed").alias("first_landed"),
            F.max("landed").alias("last_landed"),
        )
        .filter(F.col("row_count") > 1)
    )


def summarize_loads(tables: LandingTables) -> DataFrame:
    """Count rows, unparseable keys and timestamps, and distinct keys for each batch load.

    ``new_keys`` appear in no earlier load and ``current_keys`` in no later one. Rows are first
    aggregated by key and load, so each window partition is bounded by the number of loads.
    """
    records = union_all(
        df.select(
            F.lit(spec.name).alias("table_name"),
            *LINEAGE_COLUMNS,
            id_or_zero(F.col(_KEY_COLUMNS[spec])).alias("key"),
            timestamp_or_null(F.col(_RAW_TIME_COLUMNS[spec]))
            .isNull()
            .alias("has_bad_time"),
        )
        for spec, df in tables.items()
    )
    key_window = Window.partitionBy("table_name", "key")
    loaded_at = F.col("loaded_at")
    is_valid_key = F.col("key") != 0
    return (
        records.groupBy("table_name", *LINEAGE_COLUMNS, "key")
        .agg(F.count("*").alias("rows"), F.count_if("has_bad_time").alias("bad_times"))
        .withColumn("is_first", loaded_at == F.min(loaded_at).over(key_window))
        .withColumn("is_last", loaded_at == F.max(loaded_at).over(key_window))
        .groupBy("table_name", *LINEAGE_COLUMNS)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(is_valid_key, 0).otherwise(F.col("rows"))).alias(
                "zero_key_rows"
            ),
            F.sum("bad_times").alias("bad_time_rows"),
            F.count_if(is_valid_key).alias("key_count"),
            F.count_if(is_valid_key & F.col("is_first")).alias("new_keys"),
            F.count_if(is_valid_key & F.col("is_last")).alias("current_keys"),
        )
    )


def profile_text_columns(tables: LandingTables) -> DataFrame:
    """Return null, empty, padded and exact distinct counts and max length per string column.

    Each table is scanned once. Values are aggregated first, so checks run once per distinct value.
    """
    text_cols = {
        spec: [name for name, dtype in spec.columns.items() if dtype == "string"]
        for spec in tables
    }
    cells = union_all(
        df.unpivot(
            F.lit(spec.name).alias("table_name"),
            text_cols[spec],
            "column_name",
            "value",
        )
        for spec, df in tables.items()
    )
    counts = cells.groupBy("table_name", "column_name", "value").agg(
        F.count("*").alias("rows")
    )
    # Add zero-count rows so that the columns of empty tables are still reported.
    placeholders = create_local_df(
        cells.sparkSession,
        ((spec.name, name, 0) for spec in tables for name in text_cols[spec]),
        {"table_name": "string", "column_name": "string", "rows": "bigint"},
    )
    value, freq = F.col("value"), F.col("rows")
    checks = {
        "null_rows": value.isNull(),
        "empty_rows": value == "",
        "padded_rows": value.startswith(" ") | value.endswith(" "),
    }
    return (
        union_all([counts, placeholders])
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(freq).alias("row_count"),
            *(
                F.sum(F.when(cond, freq).otherwise(0)).alias(name)
                for name, cond in checks.items()
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).cast("bigint").alias("max_length"),
        )
    )


def reconcile(landed: DataFrame, events: DataFrame, funnel: DataFrame) -> DataFrame:
    """Reconcile daily event counts across the bronze, silver and gold layers.

    ``bronze_ids`` minus ``moved_ids`` (events whose current version falls on another day) must
    equal both ``silver_events`` and ``gold_events``. Otherwise, a layer is stale or has lost rows.
    """
    event_date = utc.day("event_ts").alias("event_date")
    current_days = events.select("event_id", utc.day("event_ts").alias("current_day"))
    bronze_counts = (
        landed.groupBy("event_id", event_date)
        .agg(F.count("*").alias("bronze_rows"))
        .join(current_days, "event_id", "left")
        .select(
            "event_date",
            "bronze_rows",
            F.lit(1).alias("bronze_ids"),
            (F.col("current_day") != F.col("event_date"))
            .cast("int")
            .alias("moved_ids"),
        )
    )
    silver_counts = events.select(event_date, F.lit(1).alias("silver_events"))
    gold_counts = funnel.select("event_date", F.col("event_count").alias("gold_events"))
    counts = union_all([bronze_counts, silver_counts, gold_counts])
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts.columns[1:]
    )
    return counts.groupBy("event_date").agg(*totals)


def find_redelivered_events(landed: DataFrame) -> DataFrame:
    """Return the events that were delivered more than once.

    A single variant indicates harmless retries. ``tied`` flags conflicting payloads at the latest
    ``ingest_ts``, where only the tie-breaker determines the current version.
    """
    payload_cols = ("event_ts", "event_name", "user_id", "session_id", "properties")
    variants = (
        landed.groupBy("event_id", *payload_cols)
        .agg(*_count_and_time_range("ingest_ts"))
        .groupBy("event_id", "last")
        .agg(
            F.sum("rows").alias("rows"),
            F.min("first").alias("first"),
            F.count("*").alias("variants"),
        )
    )
    return (
        variants.groupBy("event_id")
        .agg(
            F.sum("rows").alias("deliveries"),
            F.sum("variants").alias("variants"),
            F.min("first").alias("first_ingest_ts"),
            F.max("last").alias("last_ingest_ts"),
            (F.max_by(variants["variants"], "last") > 1).alias("tied"),
        )
        .filter(F.col("deliveries") > 1)
    )


def ingest_lag(landed: DataFrame) -> DataFrame:
    """Summarize ingestion lag per day and source, with the exact median and 95th percentile."""
    keys = ["ingest_date", "ingest_source"]
    lag = F.col("lag")
    lags = landed.withColumns(
        {
            "ingest_date": utc.day("ingest_ts"),
            "lag": utc.millis_between("event_ts", "ingest_ts"),
        }
    )
    totals = lags.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count_if(lag < 0).alias("early_rows"),
        F.count_if(lag > LATE_AFTER_MILLIS).alias("late_rows"),
        F.max(lag).alias("max_lag_ms"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )
    percentiles = {"median_lag_ms": 50, "p95_lag_ms": 95}
    return totals.join(exact_percentiles(lags, keys, "lag", percentiles), keys).select(
        *keys,
        "row_count",
        "early_rows",
        "late_rows",
        *percentiles,
        "max_lag_ms",
        "last_ingest_ts",
    )


def freshness(tables: LandingTables) -> DataFrame:
    """Return the latest ingestion time and longest ingestion gap per landing table and source.

    Rows are first aggregated by minute, so each window partition is bounded by the time range.
    """
    ingestions = union_all(
        df.select(
            F.lit(spec.name).alias("table_name"),
            (F.col("ingest_source") if spec is EVENTS else F.lit("csv")).alias(
                "source"
            ),
            F.col(INGEST_TIME_COLUMNS[spec]).alias("landed"),
        )
        for spec, df in tables.items()
    )
    keys = ["table_name", "source"]
    previous_ts = F.lag("last").over(Window.partitionBy(*keys).orderBy("minute"))
    return (
        ingestions.groupBy(
            *keys, F.floor(F.unix_seconds("landed") / 60).alias("minute")
        )
        .agg(*_count_and_time_range("landed"))
        .withColumn(
            "silence", F.floor(utc.millis_between(previous_ts, "first") / 60_000)
        )
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_landed"),
            F.max("last").alias("last_landed"),
            F.coalesce(F.max("silence"), F.lit(0)).alias("longest_silence_minutes"),
        )
    )


def conversion_losses(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the raw values that failed to parse in current customer and order records.

    These rows account for key 0, zero totals and the null date in the sales mart. Read the inputs
    with ``read_stored()`` to include the merge columns, which retain the raw text.
    """
    failures = []
    for spec, df in ((DIM_CUSTOMER, customers), (FCT_ORDERS, orders)):
        raw = F.col(RANK)
        parse_errors = (
            F.when(
                parse(raw[name]).isNull(),
                F.struct(F.lit(name), raw[name].alias("raw_text")),
            )
            for name, parse in _CONVERSIONS[spec].items()
        )
        failures.append(
            df.select(
                F.lit(spec.name).alias("table_name"),
                F.col(spec.key).alias("key"),
                F.inline(F.array_compact(F.array(*parse_errors))).alias(
                    "column_name", "raw_text"
                ),
                raw["loaded_at"].alias("loaded_at"),
            )
        )
    return union_all(failures)


def profile_property_keys(landed: DataFrame) -> DataFrame:
    """Profile the top-level keys and JSON types in ``properties`` for each event name.

    Payloads are highly repetitive, so they are aggregated first and parsed once per event name.
    """
    entries = F.inline(json_text.value_types(F.col("properties")))
    return (
        landed.groupBy("event_name", "properties")
        .agg(*_count_and_time_range("ingest_ts"))
        .select("*", entries.alias("property_key", "value_type"))
        .groupBy("event_name", "property_key", "value_type")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def find_orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the orders whose customer ID failed to parse or is missing from the dimension."""
    customer_id = F.col("customer_id")
    dim_ids = customers.select(customer_id).filter(customer_id != 0)
    columns = ("order_id", "customer_id", "order_ts")
    orphans = lookup_join(
        orders.select(*columns), dim_ids, ["customer_id"], "order_id", "left_anti"
    )
    reason = F.when(customer_id == 0, "zero_id").otherwise("unknown_customer")
    return orphans.select(*columns, reason.alias("reason"))


def _count_and_time_range(ts_col: str) -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.min(ts_col).alias("first"),
        F.max(ts_col).alias("last"),
    ]
