"""Ingestion paths for the events landing table."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions import utc
from tierhouse.functions.conversions import timestamp_or_null
from tierhouse.models.gold import PAGE_VIEW, PRODUCT_VIEW
from tierhouse.operators.frames import create_local_df
from tierhouse.sources.messages import filter_accepted, filter_rejected, route_messages
from tierhouse.sources.schemas import EVENTS, QUARANTINE
from tierhouse.sources.scratch import materialize
from tierhouse.sources.versions import Batch
from tierhouse.sources.warehouse import Warehouse

# The two smoke test events, mapping event name to properties.
SEED_EVENTS = {PAGE_VIEW: '{"page":"/"}', PRODUCT_VIEW: '{"product_id":"SKU-1"}'}

_REPLAY_KEY = "replay"
_BAD_EVENT_TS_REASON = "bad_event_ts"


class InvalidMessages(ValueError):
    """An entire direct insert was rejected. ``faults`` holds each invalid message and its reason."""

    def __init__(self, faults: DataFrame):
        self.faults = faults
        first_fault = F.min(F.struct("message_id", "reason"))
        self.count, (self.first_id, self.first_reason) = faults.agg(
            F.count("*"), first_fault
        ).first()
        super().__init__(f"Nothing was inserted; invalid messages: {self.count}")


def land_events(
    warehouse: Warehouse, routed: DataFrame, batch: Batch | None = None
) -> None:
    """Append accepted messages to the landing table and quarantine the rest.

    Passing a ``batch`` makes the write to each table idempotent.
    """
    # Cache so both writes share one parse. Only rejected messages still need their bodies.
    cached = routed.withColumn(
        "body", F.when(F.col("reason").isNotNull(), F.col("body"))
    ).persist()
    try:
        warehouse[EVENTS].append(filter_accepted(cached), batch)
        quarantine(warehouse, cached, batch)
    finally:
        cached.unpersist()


def quarantine(
    warehouse: Warehouse, routed: DataFrame, batch: Batch | None = None
) -> None:
    """Append rejected messages to the dead-letter table, rebalancing to avoid small files."""
    warehouse[QUARANTINE].append(filter_rejected(routed).hint("rebalance"), batch)


def insert_direct(warehouse: Warehouse, routed: DataFrame) -> DataFrame:
    """Append routed messages directly to the landing table, all or nothing, and return the new rows.

    This path neither quarantines nor timestamps messages. If any is invalid or lacks an ingest
    metadata field (``no_ingest_stamp``), nothing is inserted and :class:`InvalidMessages`
    is raised.
    """
    reason = F.coalesce("reason", F.when(~F.col("self_stamped"), "no_ingest_stamp"))
    body = F.when(reason.isNotNull(), F.col("body"))
    validated = materialize(routed.withColumns({"reason": reason, "body": body}))
    if not filter_rejected(validated).isEmpty():
        raise InvalidMessages(filter_rejected(validated))
    with warehouse[EVENTS].appending(validated) as inserted:
        return inserted


def import_history(warehouse: Warehouse, events: DataFrame) -> None:
    """Backfill events ingested elsewhere, writing separate files for each ingest day."""
    table = warehouse[EVENTS]
    with_ingest_day = events.withColumn("ingest_day", utc.day("ingest_ts")).hint(
        "rebalance", "ingest_day"
    )
    table.publish_added(table.write_apart(with_ingest_day, "ingest_day"))


def seed(warehouse: Warehouse) -> None:
    """Append two smoke test events with new IDs and the current timestamp."""
    warehouse[EVENTS].append(build_seed_events(warehouse.spark))


def build_seed_events(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of ``SEED_EVENTS`` with the landing table's schema."""
    now = utc.now()
    rows = (
        (str(uuid4()), now, name, "u1", "s1", properties, now, "seed", None)
        for name, properties in SEED_EVENTS.items()
    )
    return create_local_df(spark, rows, EVENTS.columns).coalesce(1)


def replay_dead_letters(warehouse: Warehouse) -> DataFrame:
    """Reprocess quarantined messages whose only error is the format of their event timestamp.

    Timestamps are read with the batch pipeline's lenient parser. A missing ``ingest_ts`` still
    defaults to the original arrival time, so a replay never supersedes a later correction.

    The commit that removes the messages from quarantine also records their staged landing folders.
    If the job stops before those are published, the next replay publishes them first, so no message
    is lost or duplicated. Returns the recovered rows with their ``message_id``.
    """
    landing_table = warehouse[EVENTS]
    dead_letter_table = warehouse[QUARANTINE]

    def publish_last_replay() -> None:
        if last_replay := dead_letter_table.version().marks.get(_REPLAY_KEY):
            landing_table.publish_added(
                last_replay["folders"], Batch(_REPLAY_KEY, last_replay["number"])
            )

    publish_last_replay()
    snapshot = dead_letter_table.version()
    quarantined = dead_letter_table.read(snapshot.folders)
    has_bad_event_ts = F.col("reason") == _BAD_EVENT_TS_REASON
    retried = materialize(
        route_messages(
            quarantined.filter(has_bad_event_ts), read_event_time=timestamp_or_null
        )
    )
    if staged_folders := landing_table.write(filter_accepted(retried)):
        still_rejected = filter_rejected(retried).withColumn(
            "reason", F.lit(_BAD_EVENT_TS_REASON)
        )
        remaining_folders = dead_letter_table.write(
            quarantined.filter(~has_bad_event_ts).unionByName(still_rejected)
        )
        replay_metadata = {
            _REPLAY_KEY: {"number": snapshot.number, "folders": staged_folders}
        }
        dead_letter_table.exchange(
            snapshot.folders, remaining_folders, marks=replay_metadata
        )
        publish_last_replay()
    return filter_accepted(retried).select("message_id", *EVENTS.columns)
