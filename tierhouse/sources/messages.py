"""Read event messages, validate them and parse them into event columns.

A message is a row of ``message_id``, ``received_at`` and ``body``, the raw JSON payload.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions import json_text
from tierhouse.functions.conversions import event_time_or_null
from tierhouse.functions.text import matches
from tierhouse.operators.frames import alias_columns, with_pushdown_barrier
from tierhouse.sources.files import build_file_stream_reader
from tierhouse.sources.schemas import EVENTS, MESSAGE_COLUMNS, to_ddl

# Default ingest_source for events that arrive through the HTTP router without one.
ROUTER_SOURCE = "nifi_http"

_UUID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"


def stream_parquet(
    spark: SparkSession, folder: str, max_files_per_batch: int
) -> DataFrame:
    """Stream messages from the Parquet files that a listener writes to a folder."""
    return (
        build_file_stream_reader(spark, max_files_per_batch)
        .schema(to_ddl(MESSAGE_COLUMNS))
        .parquet(folder)
    )


def stream_json_lines(
    spark: SparkSession, folder: str, max_files_per_batch: int
) -> DataFrame:
    """Stream messages from JSON Lines files as they arrive in a folder."""
    return _from_lines(
        build_file_stream_reader(spark, max_files_per_batch).text(folder)
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read messages from JSON Lines files."""
    return _from_lines(spark.read.text(path))


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return kafka_df.select(
        F.xxhash64("topic", "partition", "offset").alias("message_id"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("body"),
    )


def route_messages(
    messages_df: DataFrame,
    read_event_time: Callable[[Column], Column] = event_time_or_null,
) -> DataFrame:
    """Parse and validate each message, adding the nine event columns and a rejection reason.

    ``reason`` is null for an accepted message, otherwise the first of ``bad_json``,
    ``bad_event_id``, ``bad_event_ts``, ``no_event_name`` and ``bad_ingest_ts`` that applies.
    ``self_stamped`` is true if the body supplies both ``ingest_ts`` and ``ingest_source``. A
    missing ``ingest_ts`` defaults to ``received_at`` rather than the current time, so reprocessing
    a message is deterministic.
    """
    body = F.col("body")
    payload = F.col("_sent")
    timestamps = F.col("_times")
    ts_struct = F.struct(
        read_event_time(payload["event_ts"]).alias("event"),
        event_time_or_null(payload["ingest_ts"]).alias("ingest"),
    )
    parsed_df = with_pushdown_barrier(
        messages_df, "_sent", json_text.parse_object_fields(body, EVENTS.columns)
    )
    reason = (
        F.when(payload.isNull(), "bad_json")
        .when(
            payload["event_id"].isNull() | ~matches(payload["event_id"], _UUID_PATTERN),
            "bad_event_id",
        )
        .when(timestamps["event"].isNull(), "bad_event_ts")
        .when(payload["event_name"].isNull(), "no_event_name")
        .when(
            payload["ingest_ts"].isNotNull() & timestamps["ingest"].isNull(),
            "bad_ingest_ts",
        )
    )
    properties = json_text.restore_unicode_characters(
        payload["properties"], "properties", body
    )
    received_ts = F.timestamp_seconds(F.unix_seconds("received_at"))
    columns = {
        "reason": reason,
        "self_stamped": payload["ingest_ts"].isNotNull()
        & payload["ingest_source"].isNotNull(),
        "event_id": F.lower(payload["event_id"]),
        "event_ts": timestamps["event"],
        "event_name": payload["event_name"],
        "user_id": payload["user_id"],
        "session_id": payload["session_id"],
        "properties": F.coalesce(properties, F.lit("")),
        "ingest_ts": F.coalesce(timestamps["ingest"], received_ts),
        "ingest_source": F.coalesce(payload["ingest_source"], F.lit(ROUTER_SOURCE)),
        "_raw": payload["_raw"],
    }
    return with_pushdown_barrier(parsed_df, "_times", ts_struct).select(
        *MESSAGE_COLUMNS, *alias_columns(columns)
    )


def filter_accepted(routed_df: DataFrame) -> DataFrame:
    """Return the routed messages that passed validation."""
    return routed_df.filter(F.col("reason").isNull())


def filter_rejected(routed_df: DataFrame) -> DataFrame:
    """Return the original messages that failed validation, with their rejection reason."""
    return routed_df.filter(F.col("reason").isNotNull()).select(
        *MESSAGE_COLUMNS, "reason"
    )


def _from_lines(lines_df: DataFrame) -> DataFrame:
    """Convert non-empty lines to messages, using the file modification time as ``received_at``.

    Duplicate lines within a file share a ``message_id``.
    """
    return lines_df.filter(F.col("value") != "").select(
        F.xxhash64("_metadata.file_path", "value").alias("message_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )
