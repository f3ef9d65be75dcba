"""Test the streaming jobs, including micro-batching, restarts and replay."""

from __future__ import annotations

import json
import os
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    list_scanned_files,
    recorded_writes,
    run_reference_sql,
)
from tierhouse.plans import shop
from tierhouse.plans.compaction import compact
from tierhouse.plans.events import build_seed_events
from tierhouse.queries.inputs import InputTables
from tierhouse.queries.streams import realtime_events_to_gold
from tierhouse.sources import schemas
from tierhouse.sources.messages import stream_json_lines
from tierhouse.sources.schemas import EVENTS, FCT_EVENTS, FCT_ORDERS
from tierhouse.streaming import replay
from tierhouse.streaming.carts import start_cart_matching
from tierhouse.streaming.monitor import start_monitor
from tierhouse.streaming.realtime import start_landing, start_realtime
from tierhouse.streaming.replay import replayed
from tierhouse.streaming.upserts import start_upsert_stream, start_upserts

# Job name -> (start function, source name, reference SQL name for each output table).
JOBS = {
    "landing": (
        start_landing,
        "event_messages",
        {EVENTS: "stream_events_landing", schemas.QUARANTINE: "events_quarantine"},
    ),
    "realtime": (
        start_realtime,
        "event_messages",
        {
            EVENTS: "events_with_messages",
            schemas.FUNNEL_DAILY: "realtime_events_to_gold",
        },
    ),
    "products": (
        partial(start_upserts, model=shop.FCT_EVENTS, marts=[shop.PRODUCT_POPULARITY]),
        "bronze_events",
        {
            FCT_EVENTS: "silver_fct_events",
            schemas.PRODUCT_POPULARITY: "gold_product_popularity",
        },
    ),
    "sales": (
        partial(start_upserts, model=shop.FCT_ORDERS, marts=[shop.SALES_DAILY]),
        "orders_raw",
        {FCT_ORDERS: "silver_fct_orders", schemas.SALES_DAILY: "gold_sales_daily"},
    ),
    "monitor": (
        start_monitor,
        "event_messages",
        {schemas.INGEST_MONITOR: "stream_ingest_monitor"},
    ),
    "carts": (
        start_cart_matching,
        "event_messages",
        {schemas.CART_PURCHASES: "stream_cart_purchases"},
    ),
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> InputTables:
    return InputTables(
        spark, awkward.write_inputs(tmp_path_factory.mktemp("streams"), seed=2)
    )


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def make_cart_message(event_number: int, event_name: str, event_ts: str) -> str:
    """Build a JSON Lines event message with a fixed session and product."""
    event = {
        "event_id": awkward.event_id(event_number),
        "event_name": event_name,
        "event_ts": event_ts,
    }
    return (
        json.dumps(event | {"session_id": "s", "properties": '{"product_id":"p"}'})
        + "\n"
    )


def test_funnel_is_built_when_message_stream_is_empty(spark, tmp_path):
    input_dir = awkward.write_inputs(tmp_path, seed=2)
    pq.write_table(
        create_arrow_table(schemas.MESSAGE_COLUMNS, []),
        tmp_path / "event_messages.parquet",
    )
    assert_same_rows(
        realtime_events_to_gold(spark, input_dir),
        run_reference_sql(input_dir, "gold_funnel_daily"),
    )


def test_micro_batch_respects_max_files_per_trigger(warehouse, inbox):
    for i in range(3):
        (inbox / f"{i}.json").write_text(
            make_cart_message(i, "x", "2025-07-01 10:00:00") + "{\n"
        )
    query = start_landing(
        warehouse, stream_json_lines(warehouse.spark, str(inbox), 2), None
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [4, 2]
    assert (
        warehouse[EVENTS].read().count()
        == warehouse[schemas.QUARANTINE].read().count()
        == 3
    )


def test_late_file_with_old_modification_time_is_ingested(warehouse, inbox):
    for i, mtime in enumerate([1_750_000_000, 1_650_000_000]):
        (inbox / f"{i}.json").write_text(
            make_cart_message(i, "x", "2025-07-01 10:00:00")
        )
        os.utime(inbox / f"{i}.json", (mtime, mtime))
        stream = stream_json_lines(warehouse.spark, str(inbox), 1)
        start_landing(warehouse, stream, None).awaitTermination()
    assert warehouse[EVENTS].read().count() == 2


def test_cart_match_is_deduplicated_when_events_are_resent_on_another_day(
    warehouse, inbox
):
    file_contents = [
        make_cart_message(2, "purchase", "2025-07-02 00:30:00"),
        make_cart_message(1, "add_to_cart", "2025-07-01 23:30:00")
        + make_cart_message(3, "add_to_cart", "2025-07-01 23:29:59.999"),
        make_cart_message(1, "add_to_cart", "2025-07-20 10:00:00")
        + make_cart_message(2, "purchase", "2025-07-20 10:00:00"),
    ]
    for i, lines in enumerate(file_contents):
        (inbox / f"{i}.json").write_text(lines)
        stream = stream_json_lines(warehouse.spark, str(inbox), 1)
        start_cart_matching(warehouse, stream, None).awaitTermination()
    matches_df = warehouse[schemas.CART_PURCHASES].read()
    assert_same_rows(matches_df, [("s", "p", awkward.event_id(1), awkward.event_id(2))])


def test_matching_new_purchases_does_not_scan_existing_matches(warehouse, inbox):
    for hour in (1, 5):
        event_ts = f"2025-07-01 0{hour}:00:00"
        lines = make_cart_message(hour, "add_to_cart", event_ts) + make_cart_message(
            hour + 1, "purchase", event_ts
        )
        (inbox / f"{hour}.json").write_text(lines)
        with recorded_writes() as writes:
            stream = stream_json_lines(warehouse.spark, str(inbox), 1)
            start_cart_matching(warehouse, stream, None).awaitTermination()
    matches_table = warehouse[schemas.CART_PURCHASES]
    assert writes and list_scanned_files(writes.values(), matches_table.data_path) == []
    assert matches_table.read().count() == 2


def test_upsert_stream_reads_only_committed_landing_data(inputs, tmp_path):
    warehouse = inputs.warehouse()
    initial_df, *batch_dfs = inputs.landed(EVENTS).randomSplit([1.0, 1.0, 1.0], seed=1)
    initial_df.write.parquet(str(tmp_path / "adopted"))
    warehouse[EVENTS].adopt(str(tmp_path / "adopted"))
    for batch_df in batch_dfs:
        warehouse[EVENTS].append(batch_df)
        warehouse[EVENTS].write(build_seed_events(inputs.spark))
        compact(warehouse[EVENTS])
        start_upsert_stream(
            warehouse, [shop.FCT_EVENTS], interval=None
        ).awaitTermination()
    assert_same_rows(
        warehouse[FCT_EVENTS].read(),
        run_reference_sql(inputs.data_dir, "silver_fct_events"),
    )


def test_large_replay_is_split_into_more_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "MAX_BATCH_BYTES", 1_200)
    spark.range(0, 120, 1, 12).write.parquet(str(tmp_path / "rows"))
    batch_sizes = []
    with replayed(spark, str(tmp_path / "rows"), {"id": "bigint"}) as stream:
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert len(batch_sizes) > 3 and sum(batch_sizes) == 120


@pytest.mark.parametrize("files", [1, 12])
def test_replay_delivers_all_rows_across_multiple_batches(spark, tmp_path, files):
    spark.range(0, 120, 1, files).write.parquet(str(tmp_path / "rows"))
    batches = []
    with replayed(spark, str(tmp_path / "rows"), {"id": "bigint"}) as stream:
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(batch_df.collect())
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert len(batches) == 3
    assert_same_rows([row for batch in batches for row in batch], zip(range(120)))
