"""Test event message routing and replay, using synthetic messages."""

from __future__ import annotations

import json

import pytest

from tests.support import assert_same_rows, at, create_df, plan_of
from tierhouse.plans import events
from tierhouse.sources.messages import filter_accepted, from_kafka, route_messages
from tierhouse.sources.schemas import EVENTS, MESSAGE_COLUMNS, QUARANTINE

EVENT_ID = "0123abcd-0000-4000-8000-00000000000f"
RECEIVED_AT = at("2025-07-01 10:00:05.900")


def make_message_body(**overrides) -> str:
    defaults = {
        "event_id": EVENT_ID,
        "event_ts": "2025-07-01 10:00:00",
        "event_name": "page_view",
    }
    return json.dumps(defaults | overrides, ensure_ascii=False)


def route_bodies(spark, bodies):
    rows = [(message_id, RECEIVED_AT, body) for message_id, body in enumerate(bodies)]
    return route_messages(create_df(spark, MESSAGE_COLUMNS, rows).repartition(2))


def test_reports_first_matching_rejection_reason(spark):
    expected = {
        f" {make_message_body(event_name='')}\n": None,
        make_message_body(ingest_ts=None, other=[1]): None,
        None: "bad_json",
        make_message_body()[:-1]: "bad_json",
        make_message_body() + "x": "bad_json",
        f"[{make_message_body()}]": "bad_json",
        make_message_body().replace('"', "'"): "bad_json",
        '{}],"items":[' + make_message_body(): "bad_json",
        make_message_body() + ',{"~end":""}]} junk': "bad_json",
        "{}": "bad_event_id",
        make_message_body().replace("event_id", "Event_ID"): "bad_event_id",
        make_message_body(event_id=EVENT_ID + "\n", event_ts="x"): "bad_event_id",
        make_message_body(event_ts="2025-07-01", event_name=None): "bad_event_ts",
        make_message_body(event_ts=1751364000): "bad_event_ts",
        make_message_body(event_name=None, ingest_ts=""): "no_event_name",
        make_message_body(ingest_ts=""): "bad_ingest_ts",
    }
    assert_same_rows(
        route_bodies(spark, expected).select("body", "reason"), expected.items()
    )


def test_fills_missing_fields_and_preserves_producer_ingest_metadata(strained):
    body_with_metadata = make_message_body(
        event_id=EVENT_ID.upper(),
        event_ts="2025-07-01T12:00:00.1239+02:00",
        user_id=42,
        session_id="",
        properties="not json",
        ingest_ts="2025-07-01T10:00:01.5Z",
        ingest_source="app",
        _raw="r",
    )
    timestamps = [
        at(f"2025-07-01 10:00:{seconds}") for seconds in ("00", "05", "00.123", "01.5")
    ]
    assert_same_rows(
        route_bodies(strained, [make_message_body(), body_with_metadata]).select(
            *EVENTS.columns, "self_stamped"
        ),
        [
            (
                EVENT_ID,
                timestamps[0],
                "page_view",
                None,
                None,
                "",
                timestamps[1],
                "nifi_http",
                None,
                False,
            ),
            (
                EVENT_ID,
                timestamps[2],
                "page_view",
                "42",
                "",
                "not json",
                timestamps[3],
                "app",
                "r",
                True,
            ),
        ],
    )


def test_nested_properties_become_compact_json_and_strings_are_unchanged(spark):
    nested = {"z": "\U0001f600 é \\uD83D", "a": [1, None]}
    escaped = '{"q": "\\uD83D\\uDE00"}'
    routed_df = route_bodies(
        spark,
        [make_message_body(properties=nested), make_message_body(properties=escaped)],
    ).select("properties")
    compact = json.dumps(nested, ensure_ascii=False, separators=(",", ":"))
    assert_same_rows(routed_df, [(compact,), (escaped,)])


def test_body_is_parsed_once_regardless_of_filters(spark):
    plan = plan_of(
        filter_accepted(route_bodies(spark, [make_message_body()]))
        .filter("user_id != ''")
        .select("event_ts")
    )
    assert plan.count("from_json(") == 1


def test_kafka_records_are_converted_to_messages(spark):
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    kafka_df = create_df(
        spark,
        schema,
        [("t", 0, n, RECEIVED_AT, make_message_body().encode()) for n in range(2)],
    )
    assert (
        filter_accepted(route_messages(from_kafka(kafka_df)))
        .select("message_id")
        .distinct()
        .count()
        == 2
    )


def test_routing_preserves_numeric_literals(spark):
    properties = '{"revenue":1e999,"rate":0.1234567890123456789012}'
    body = f'{make_message_body()[:-1]}, "user_id": 12345678.0, "properties": {properties}}}'
    routed_df = route_bodies(spark, [body]).select("user_id", "properties")
    assert_same_rows(routed_df, [("12345678.0", properties)])


def test_direct_insert_rejects_entire_batch_if_any_message_is_invalid(warehouse):
    body_with_metadata = make_message_body(
        ingest_ts="2025-07-01 10:00:01", ingest_source="app"
    )
    with pytest.raises(events.InvalidMessages) as exc_info:
        events.insert_direct(
            warehouse,
            route_bodies(
                warehouse.spark, [body_with_metadata, make_message_body(), None]
            ),
        )
    invalid_df = exc_info.value.faults.select("message_id", "body", "reason")
    assert_same_rows(
        invalid_df, [(1, make_message_body(), "no_ingest_stamp"), (2, None, "bad_json")]
    )
    assert warehouse[EVENTS].read().isEmpty()
    assert (
        events.insert_direct(
            warehouse, route_bodies(warehouse.spark, [body_with_metadata] * 2)
        ).count()
        == 2
    )
    assert warehouse[EVENTS].read().count() == 2
