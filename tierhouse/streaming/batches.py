"""Start streaming queries that process micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierhouse.sources.versions import Batch
from tierhouse.sources.warehouse import Warehouse

REFRESH_INTERVAL = "5 minutes"


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, Batch], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch_df, batch)`` every ``interval``.

    If ``interval`` is None, process all available input and stop.

    On restart, Spark replays the last batch with the same batch ID. The batch's writer is
    identified by the query ID stored in the checkpoint, so a stream that starts again at batch 0
    from a new checkpoint is not mistaken for a replay.
    """
    sc = warehouse.spark.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Affects only the stream's cloned session. Batches are cached too briefly to be worth compressing.
        batch_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", False
        )
        batch_handler(
            batch_df,
            Batch(f"{name}:{sc.getLocalProperty('sql.streaming.queryId')}", batch_id),
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.checkpoint(name))
        .trigger(**trigger)
        .start()
    )
