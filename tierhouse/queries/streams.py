"""Queries that run each streaming job over a full input table in several micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierhouse.plans import shop
from tierhouse.plans.refresh import refresh
from tierhouse.queries.inputs import InputTables
from tierhouse.sources import schemas
from tierhouse.sources.schemas import TableSpec
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming.carts import start_cart_matching
from tierhouse.streaming.monitor import start_monitor
from tierhouse.streaming.realtime import start_landing, start_realtime
from tierhouse.streaming.upserts import start_upserts


def stream_events_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into an empty landing table, quarantining invalid ones."""
    warehouse = _run_streaming_job(
        start_landing, InputTables(spark, data_dir), "event_messages"
    )
    return warehouse[schemas.EVENTS].read()


def realtime_events_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed messages to bronze events, refreshing as they arrive; return the funnel."""
    warehouse = _run_streaming_job(
        start_realtime, InputTables(spark, data_dir), "event_messages", schemas.EVENTS
    )
    # An empty stream triggers no micro-batch, but the existing events must still be aggregated.
    if not warehouse[schemas.FUNNEL_DAILY].version().number:
        refresh(warehouse, shop.EVENT_MODELS)
    return warehouse[schemas.FUNNEL_DAILY].read()


def stream_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed bronze rows into the events fact table, with no limit on late arrivals."""
    job = partial(start_upserts, model=shop.FCT_EVENTS)
    warehouse = _run_streaming_job(job, InputTables(spark, data_dir), "bronze_events")
    return warehouse[schemas.FCT_EVENTS].read()


def stream_product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the product mart from a stream, retracting counts when an event is corrected."""
    job = partial(start_upserts, model=shop.FCT_EVENTS, marts=[shop.PRODUCT_POPULARITY])
    warehouse = _run_streaming_job(job, InputTables(spark, data_dir), "bronze_events")
    return warehouse[schemas.PRODUCT_POPULARITY].read()


def stream_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the orders fact table and the sales mart from a stream of bronze orders."""
    job = partial(start_upserts, model=shop.FCT_ORDERS, marts=[shop.SALES_DAILY])
    warehouse = _run_streaming_job(job, InputTables(spark, data_dir), "orders_raw")
    return warehouse[schemas.SALES_DAILY].read()


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, accepted, rejected and late messages, and bytes, per five-minute window."""
    warehouse = _run_streaming_job(
        start_monitor, InputTables(spark, data_dir), "event_messages"
    )
    return warehouse[schemas.INGEST_MONITOR].read()


def stream_cart_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match purchases to cart additions of the same session and product within an hour."""
    warehouse = _run_streaming_job(
        start_cart_matching, InputTables(spark, data_dir), "event_messages"
    )
    return warehouse[schemas.CART_PURCHASES].read()


def _run_streaming_job(
    job: Callable[..., StreamingQuery],
    inputs: InputTables,
    source: str,
    *preloaded_tables: TableSpec,
) -> Warehouse:
    """Run a streaming job on a temporary warehouse until the source is exhausted."""
    warehouse = inputs.warehouse(*preloaded_tables)
    with inputs.stream(source) as stream_df:
        job(warehouse, stream_df, interval=None).awaitTermination()
    return warehouse
