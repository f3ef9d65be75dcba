"""Throughput and failure metrics for the realtime pipeline, in five-minute windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierhouse.operators.frames import sum_by_key
from tierhouse.sources.messages import route_messages
from tierhouse.sources.schemas import INGEST_MONITOR
from tierhouse.sources.versions import Batch
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming import batches

WINDOW_SECONDS = 300


def start_monitor(
    warehouse: Warehouse,
    messages: DataFrame,
    interval: str | None = batches.REFRESH_INTERVAL,
) -> StreamingQuery:
    """Keep ``ops.ingest_monitor`` current by adding each batch's counts to it, once.

    No window ever closes, so a message counts however late it is read. The table has one row per
    window, about 105,000 a year whatever the traffic.
    """
    table = warehouse[INGEST_MONITOR]

    def merge_metrics(metrics: DataFrame, batch: Batch) -> None:
        base_version = table.version()
        if not base_version.holds(batch):
            new_folders = table.write(
                sum_by_key("window_start", [table.read(base_version.folders), metrics])
            )
            table.exchange(
                base_version.folders,
                new_folders,
                marks=batch.marks,
                unchanged_since=base_version,
            )

    return batches.start(
        warehouse,
        INGEST_MONITOR.name,
        _compute_message_metrics(messages),
        merge_metrics,
        interval,
    )


def _compute_message_metrics(messages: DataFrame) -> DataFrame:
    """Compute per-message metrics. An event is late if it is over one window old when received."""
    is_accepted = F.col("reason").isNull()
    is_late = (
        F.unix_micros("received_at") - F.unix_micros("event_ts")
        > WINDOW_SECONDS * 10**6
    )
    return route_messages(messages).select(
        F.window("received_at", f"{WINDOW_SECONDS} seconds")["start"].alias(
            "window_start"
        ),
        F.lit(1).alias("messages"),
        is_accepted.cast("int").alias("accepted"),
        (~is_accepted).cast("int").alias("rejected"),
        (is_accepted & is_late).cast("int").alias("late"),
        F.coalesce(F.octet_length("body"), F.lit(0)).alias("body_bytes"),
    )
