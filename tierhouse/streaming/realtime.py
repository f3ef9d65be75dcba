"""Realtime pipeline from messages to the landing table, then to silver and the event marts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierhouse.plans.events import land_events
from tierhouse.plans.refresh import refresh
from tierhouse.plans.shop import EVENT_MODELS
from tierhouse.sources.messages import route_messages
from tierhouse.sources.versions import Batch
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming import batches

LANDING_INTERVAL = "30 seconds"

# Both jobs ingest the same messages. Sharing a checkpoint lets one take over from the other.
_STREAM_NAME = "event_messages"


def start_landing(
    warehouse: Warehouse,
    messages: DataFrame,
    interval: str | None = LANDING_INTERVAL,
    after_batch: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Validate, enrich and write each message exactly once to ``bronze.events`` or quarantine."""

    def process_batch(routed_messages: DataFrame, batch: Batch) -> None:
        land_events(warehouse, routed_messages, batch)
        after_batch()

    return batches.start(
        warehouse, _STREAM_NAME, route_messages(messages), process_batch, interval
    )


def start_realtime(
    warehouse: Warehouse,
    messages: DataFrame,
    interval: str | None = batches.REFRESH_INTERVAL,
) -> StreamingQuery:
    """Ingest messages and, after each batch, refresh and test silver events and both event marts.

    The refresh is incremental and also picks up rows ingested by other jobs in the meantime.
    """
    refresh_models = partial(refresh, warehouse, EVENT_MODELS, incremental=True)
    return start_landing(warehouse, messages, interval, refresh_models)
