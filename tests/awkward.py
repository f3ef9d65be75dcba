"""Generators for small synthetic input tables with ties, hot keys and malformed values."""

from __future__ import annotations

import csv
import json
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import create_arrow_table, at
from tierhouse.queries.inputs import INPUT_COLUMNS
from tierhouse.sources.deliveries import FIELDS

DAYS = [*["2025-05-31"] * 6, "2025-05-25", "2025-05-02", "1970-01-01", "2026-01-01"]
EVENT_NAMES = [
    *["page_view", "product_view", "add_to_cart", "purchase"] * 3,
    "product_view",
    "",
    "PAGE",
]
PRODUCTS = [
    "a",
    "a",
    "a",
    "A",
    "b",
    "c",
    "d",
    "é",
    "～",
    "\U0001f600",
    "unknown",
    "",
    7,
    None,
]
PAGES = ["/", "/", "/a", "/a/", "/A", " /b", "", None]
REVENUES = [12.5, 3, -1.25, "8.5", " 2", "nan", "inf", True, None]
INVALID_JSON_OBJECTS = [
    "",
    "{",
    '{"page":"/a"',
    "{'page':'/a'}",
    '[{"page":"/a"}]',
    '{"page":"/a"}x',
    "null",
]

BAD_IDS = ["", "NULL", "#7", "7.0", " 7", "-7", "9223372036854775808", "0"]
AMOUNTS = [
    "10",
    "19.50",
    "1e2",
    "-5",
    ".5",
    "10",
    "3.25",
    "",
    "1,5",
    "nan",
    "inf",
    "-Infinity",
]
DATES = [
    "2025-01-31",
    "2025-05-01",
    "2025-06-01",
    "2025-02-30",
    "2025-1-3",
    "1969-12-31",
    "",
]
TIMES = [
    "2025-05-31 23:59:59",
    "2025-06-01T01:30:00+02:00",
    "2025-06-01",
    "1748736000",
    "20250525120000",
    "24/05/2025",
    "02 Jun 2025 08:00:00",
    "2025-02-10 10:00:00.75",
    "2025-07-01 00:00:00",
    "10:00:00",
    "",
]
LOAD_TIMES = [
    at("2025-04-30 23:59:59"),
    at("2025-05-31 12:00"),
    at("2025-06-01"),
    at("2025-06-09"),
]


def event_id(number: int) -> str:
    return f"{number:08x}-0000-4000-8000-00000000000a"


def events(random: Random, count: int) -> list[dict]:
    """Generate skewed bronze events: one event id, user and session each cover about a third."""

    def choose_skewed_key(hot_key, regular_key):
        return hot_key if random.random() < 0.3 else regular_key

    def nullable_id(prefix: str, cardinality: int) -> str | None:
        regular_id = f"{prefix}{random.randrange(cardinality)}"
        return random.choice(
            [None, "", *[choose_skewed_key(f"{prefix}_hot", regular_id)] * 6]
        )

    rows = [
        {
            "event_id": event_id(choose_skewed_key(0, random.randrange(count))),
            "event_ts": _random_timestamp(random),
            "event_name": random.choice(EVENT_NAMES),
            "user_id": nullable_id("u", count // 6),
            "session_id": nullable_id("s", count // 12),
            "properties": _random_properties(random),
            "ingest_ts": _random_timestamp(random),
            "ingest_source": random.choice(["app", "app", "seed", ""]),
            "_raw": random.choice([None, None, " raw "]),
        }
        for _ in range(count)
    ]
    tied_rows = [
        row | {"user_id": nullable_id("u", 5), "session_id": nullable_id("s", 5)}
        for row in random.sample(rows, count // 6)
    ]
    return [*rows, *tied_rows, *random.sample(rows, count // 10)]


def messages(random: Random, count: int) -> list[dict]:
    """Generate messages containing new events, updates to :func:`events`, or invalid payloads."""

    def build_body(event: dict) -> str | None:
        payload = event | {
            name: event[name].isoformat() for name in ("event_ts", "ingest_ts")
        }
        payload |= random.choice(
            [
                *[{}] * 8,
                {"event_id": event["event_id"].upper()},
                {"event_id": "7"},
                {"event_ts": random.choice(TIMES)},
                {"event_ts": 1748736000},
                {"event_ts": "24/05/2025", "event_name": None},
                {"ingest_ts": "soon"},
                {"ingest_ts": None},
                {"ingest_ts": None, "ingest_source": None, "properties": None},
                {"event_name": None},
                {"user_id": 42},
                {
                    "properties": {
                        "product_id": random.choice(PRODUCTS),
                        "tags": [1, "x"],
                    }
                },
            ]
        )
        text = json.dumps(
            payload, ensure_ascii=random.random() < 0.5, indent=random.choice([None, 1])
        )
        return random.choice(
            [*[text] * 20, text[:-3], f"[{text}]", f"{text}{text}", None]
        )

    return [
        {
            "message_id": i,
            "received_at": _random_timestamp(random),
            "body": build_body(event),
        }
        for i, event in enumerate(events(random, count))
    ]


def customer(random: Random) -> dict:
    return {
        "customer_id": _random_raw_id(random, 25),
        "email": random.choice(
            ["a@x.test", " A@x.test ", "\ta@x.test", "", 'q"c,n\n@x.test']
        ),
        "country_code": random.choice(
            ["de", "DE", " us ", "", "\tfr", "ßi", "österreich"]
        ),
        "created_at": random.choice(TIMES),
        "signup_date": random.choice(DATES),
    }


def order(random: Random) -> dict:
    return {
        "order_id": _random_raw_id(random, 250),
        "customer_id": random.choice(
            ["1", _random_raw_id(random, 30), _random_raw_id(random, 30)]
        ),
        "order_total": random.choice(AMOUNTS),
        "order_ts": random.choice(TIMES),
        "currency": random.choice(["USD", "USD", " USD ", "usd", "EUR", "", "\t€"]),
    }


def landed(random: Random, make_record, count: int) -> list[dict]:
    """Generate raw :func:`customer` or :func:`order` rows from loads with tied timestamps."""
    loads = [
        {"load_id": f"load-{i}", "file_name": f"{i % 3}.csv", "loaded_at": loaded_at}
        for i, loaded_at in enumerate(LOAD_TIMES * 2)
    ]
    rows = [random.choice(loads) | make_record(random) for _ in range(count)]
    return [*rows, *random.sample(rows, count // 10)]


def csv_line(fields) -> str:
    buffer = StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def generate_csv_archive(random: Random) -> tuple[list[tuple], list[tuple]]:
    """Generate CSV deliveries with reordered, duplicate and missing columns, and ragged rows."""
    files = [(99, "stock", "stock.csv", LOAD_TIMES[0], "a")]
    lines = [(99, 1, "1"), (98, 1, "1")]
    for dataset, make_record in (("customers", customer), ("orders", order)):
        columns = list(FIELDS[dataset])
        for header, num_rows, extra_lines in [
            (columns, 60, ["", ",,,,", "1,2,3,4,,surplus"]),
            ([columns[0], "note", *reversed(columns)], 20, []),
            ([*columns, "note"], 20, ["1,2,3,4,5"]),
            (columns, 0, []),
            (columns, 5, ['1,"2,3",4,5']),
            (columns, 5, [" "]),
            (columns[1:], 5, []),
            (None, 0, ["1,2,3,4,5"]),
        ]:
            file_id, delivered_at = len(files), random.choice(
                [*LOAD_TIMES, at("2025-07-31")]
            )
            files.append(
                (file_id, dataset, "x.csv", delivered_at, header and csv_line(header))
            )
            texts = [
                csv_line(map(make_record(random).get, header)) for _ in range(num_rows)
            ] + extra_lines
            lines += [(file_id, 3 * i, text) for i, text in enumerate(texts)]
    return files, lines


def write_inputs(output_dir: Path, seed: int | None) -> str:
    """Write all input tables as Parquet; the tables are empty if ``seed`` is None."""
    tables = {}
    if seed is not None:
        random = Random(seed)
        tables["csv_files"], tables["csv_lines"] = generate_csv_archive(random)
        tables["bronze_events"] = events(random, 900)
        tables["event_messages"] = messages(random, 1_000)
        tables["customers_raw"] = landed(random, customer, 120)
        tables["orders_raw"] = landed(random, order, 500)
        tables["partner_customers_raw"] = landed(random, customer, 20)
        tables["partner_orders_raw"] = landed(random, order, 60)
    for name, schema in INPUT_COLUMNS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_timestamp(random: Random) -> datetime:
    """Pick a timestamp on a coarse grid spanning a month end, so ties and exact gaps are common."""
    offset = timedelta(
        minutes=15 * random.randrange(10), microseconds=random.choice([0, 0, 1500])
    )
    return at(f"{random.choice(DAYS)} 23:00") + offset


def _random_properties(random: Random) -> str:
    if random.random() < 0.08:
        return random.choice(INVALID_JSON_OBJECTS)
    options = {
        "product_id": PRODUCTS,
        "page": PAGES,
        "revenue": REVENUES,
        "Page": [[], {"a": 1}],
    }
    properties = {
        key: random.choice(values)
        for key, values in options.items()
        if random.random() < 0.8
    }
    return json.dumps(properties, ensure_ascii=random.random() < 0.5)


def _random_raw_id(random: Random, max_id: int) -> str:
    if random.random() < 0.3:
        return random.choice(BAD_IDS)
    return random.choice(["", "", "", "00", "+"]) + str(random.randint(1, max_id))
