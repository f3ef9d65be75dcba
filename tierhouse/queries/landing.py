"""Queries for bronze ingestion of CSV deliveries and event messages, and for table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.frames import create_local_df, union_all
from tierhouse.plans import batch, events
from tierhouse.plans.compaction import compact
from tierhouse.queries.inputs import InputTables
from tierhouse.sources import archive
from tierhouse.sources.deliveries import LANDING_TABLE
from tierhouse.sources.messages import filter_accepted, route_messages
from tierhouse.sources.schemas import (
    CUSTOMERS_RAW,
    EVENTS,
    LANDING_TABLES,
    ORDERS_RAW,
    QUARANTINE,
)
from tierhouse.sources.scratch import materialize
from tierhouse.sources.tables import MONTH_COLUMN
from tierhouse.sources.warehouse import Warehouse

_ATTEMPT_COLUMNS = {
    "attempt": "int",
    "status": "string",
    "submitted": "bigint",
    "invalid": "bigint",
    "first_invalid_id": "bigint",
    "first_reason": "string",
    "rows_after": "bigint",
}


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each expected CSV delivery for missing files, missing columns and short records."""
    inputs = InputTables(spark, data_dir)
    return archive.validate_deliveries(
        inputs.table("csv_files"), inputs.table("csv_lines")
    )


def bronze_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customer CSVs into bronze: map columns by header, trim values and add lineage."""
    return _ingest_csv(InputTables(spark, data_dir), "customers")


def bronze_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order CSVs into bronze: map columns by header, trim values and add lineage."""
    return _ingest_csv(InputTables(spark, data_dir), "orders")


def bronze_reload_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload both populated batch tables twice, then count rows and loads per source file."""
    inputs = InputTables(spark, data_dir)
    tables = (CUSTOMERS_RAW, ORDERS_RAW)
    warehouse = inputs.loaded_warehouse(*tables)
    with inputs.deliveries() as deliveries:
        batch.reload_landing_tables(warehouse, deliveries)
        batch.reload_landing_tables(warehouse, deliveries)
    bronze_df = union_all(
        warehouse[table].read().withColumn("table_name", F.lit(table.name))
        for table in tables
    )
    return bronze_df.groupBy("table_name", "file_name", "loaded_at").agg(
        F.count("*").alias("row_count"), F.count_distinct("load_id").alias("loads")
    )


def bronze_partition_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write landing tables as sorted monthly partitions; report their row counts and time ranges."""
    warehouse = InputTables(spark, data_dir).loaded_warehouse(*LANDING_TABLES)
    timestamps_df = union_all(
        warehouse[table]
        .read_stored()
        .select(
            F.lit(table.name).alias("table_name"),
            MONTH_COLUMN,
            F.col(table.month_of).alias("time"),
        )
        for table in LANDING_TABLES
    )
    return timestamps_df.groupBy("table_name", MONTH_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.min("time").alias("first_ts"),
        F.max("time").alias("last_ts"),
    )


def events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid messages to the dead-letter table with their rejection reasons."""
    return _build_warehouse_with_quarantine(InputTables(spark, data_dir))[
        QUARANTINE
    ].read()


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages, then replay those rejected only for their timestamp format."""
    return events.replay_dead_letters(
        _build_warehouse_with_quarantine(InputTables(spark, data_dir))
    )


def direct_events_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append ``self_stamped`` messages; count rows before, added and after by month and source."""
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.loaded_warehouse(EVENTS)
    before_df = warehouse[EVENTS].read_stored().withColumn("is_after", F.lit(False))
    events.insert_direct(
        warehouse,
        filter_accepted(route_messages(inputs.messages())).filter("self_stamped"),
    )
    after_df = warehouse[EVENTS].read_stored().withColumn("is_after", F.lit(True))
    rows_before = F.count_if(~F.col("is_after"))
    rows_after = F.count_if("is_after")
    return (
        before_df.unionByName(after_df)
        .groupBy(F.col(MONTH_COLUMN).alias("event_month"), "ingest_source")
        .agg(
            rows_before.alias("rows_before"),
            (rows_after - rows_before).alias("rows_added"),
            rows_after.alias("rows_after"),
        )
    )


def direct_insert_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a batch atomically; if it is rejected, retry without the invalid messages."""
    inputs = InputTables(spark, data_dir)
    attempts = []
    warehouse = inputs.loaded_warehouse(EVENTS)

    def record_attempt(
        status: str, batch_df: DataFrame, *error_details: int | str | None
    ) -> None:
        rows_after = warehouse[EVENTS].read().count()
        attempts.append(
            (len(attempts) + 1, status, batch_df.count(), *error_details, rows_after)
        )

    batch_df = materialize(
        route_messages(inputs.messages()).filter("self_stamped OR reason IS NOT NULL")
    )
    try:
        events.insert_direct(warehouse, batch_df)
    except events.InvalidMessages as error:
        record_attempt(
            "failed", batch_df, error.count, error.first_id, error.first_reason
        )
        message_key = F.struct("message_id", F.xxhash64("body").alias("body"))
        invalid_keys_df = error.faults.select(message_key.alias("reported"))
        batch_df = materialize(
            batch_df.join(invalid_keys_df, message_key == F.col("reported"), "anti")
        )
        events.insert_direct(warehouse, batch_df)
    record_attempt("ok", batch_df, 0, None, None)
    return create_local_df(spark, attempts, _ATTEMPT_COLUMNS)


def seed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the two seed events; count rows and distinct IDs by source and event name."""
    warehouse = InputTables(spark, data_dir).loaded_warehouse(EVENTS)
    events.seed(warehouse)
    return (
        warehouse[EVENTS]
        .read()
        .groupBy("ingest_source", "event_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("event_id").alias("event_ids"),
        )
    )


def compact_bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events to separate files per ingest day, compact them, and report monthly stats."""
    warehouse = Warehouse.temporary(spark)
    events.import_history(warehouse, InputTables(spark, data_dir).landed(EVENTS))
    report_columns = {
        MONTH_COLUMN: "int",
        "files_before": "bigint",
        "files_after": "bigint",
    }
    report_df = create_local_df(spark, compact(warehouse[EVENTS]), report_columns)
    return (
        warehouse[EVENTS]
        .read_stored()
        .groupBy(MONTH_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("event_id").alias("event_ids"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
        .join(report_df, MONTH_COLUMN)
    )


def _ingest_csv(inputs: InputTables, dataset: str) -> DataFrame:
    warehouse = Warehouse.temporary(inputs.spark)
    with inputs.deliveries(dataset) as deliveries:
        batch.reload_landing_tables(warehouse, deliveries, [dataset])
    return warehouse[LANDING_TABLE[dataset]].read()


def _build_warehouse_with_quarantine(inputs: InputTables) -> Warehouse:
    warehouse = Warehouse.temporary(inputs.spark)
    events.quarantine(warehouse, route_messages(inputs.messages()))
    return warehouse
