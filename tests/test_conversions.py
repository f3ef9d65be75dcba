"""Test lenient conversions on fixed cases and against a Python reference on corrupted input."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime
from math import inf, nan
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate_expression, assert_same_rows, at
from tierhouse.functions import conversions, text
from tierhouse.functions.free_form_time import free_form_time

NINE_O_CLOCK = at("2025-01-10 09:00:00")

FIXED_FORMAT_CASES = {
    "2025-01-10 09:00:00": NINE_O_CLOCK,
    "2025-01-10T09:00:00Z": NINE_O_CLOCK,
    "2025-01-10 09:00:00.999999999": NINE_O_CLOCK,
    "2025-01-10T11:30:00.5+02:30": NINE_O_CLOCK,
    "2025-01-09T23:00:00-10:00": NINE_O_CLOCK,
    "1736499600": NINE_O_CLOCK,
    "20250110090000": NINE_O_CLOCK,
    "10/01/2025 09:00:00": NINE_O_CLOCK,
    "10 Jan 2025 09:00:00": NINE_O_CLOCK,
    "2025-01-10": at("2025-01-10"),
    "29/02/2024": at("2024-02-29"),
    "000000000": at("1970-01-01"),
    "1969-12-31T23:30:00-01:00": at("1970-01-01 00:30"),
    "2105-12-31 23:59:59": at("2105-12-31 23:59:59"),
    "2025-09-28 03:00:00": at("2025-09-28 03:00"),
}
INVALID_TIMESTAMPS = [
    "",
    "pending",
    "10:00:00",
    "2025-02-30",
    "31/04/2025",
    "2025-01-10 24:00:00",
    "2025-01-10 09:00:60",
    "2106-01-01",
    "1969-12-31 23:59:59.9",
    "9999999999",
    "10 Foo 2025 09:00:00",
    None,
]

CASES = {
    conversions.id_or_zero: {
        "12": 12,
        "+7": 7,
        "0" * 40 + "7": 7,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            ["9223372036854775808", "-1", "12.0", " 12", "12\n", "١٢", "+", ""], 0
        ),
        None: 0,
    },
    conversions.amount_or_zero: {
        "49.99": 49.99,
        "5.": 5.0,
        "-.5": -0.5,
        "+1E3": 1000.0,
        "1e999": inf,
        "+INF": inf,
        "-Infinity": -inf,
        "-NaN": nan,
        **dict.fromkeys(
            ["", ".", " 2", "2\n", "12,50", "$3", "1.5d", "0x10", "1e", None], 0.0
        ),
    },
    conversions.date_or_null: {
        "1970-01-01": date(1970, 1, 1),
        "2105-12-31": date(2105, 12, 31),
        **dict.fromkeys(
            ["2025", "2025-1-3", "2025-02-30", "2025-01-03 ", "2025-01-03 10:00:00"]
        ),
        **dict.fromkeys(["1969-12-31", "2106-01-01", "03/01/2025", ""]),
    },
    conversions.timestamp_or_null: {
        **FIXED_FORMAT_CASES,
        **dict.fromkeys(
            [
                *INVALID_TIMESTAMPS,
                " 2025-01-10",
                "2025-01-10 09:00",
                "10 JAN 2025 09:00:00",
            ]
        ),
    },
    conversions.event_time_or_null: {
        "2025-01-10 09:00:00": NINE_O_CLOCK,
        "2025-01-10T09:00:00.05Z": at("2025-01-10 09:00:00.050"),
        "2025-01-10T10:00:00.123999999+01:00": at("2025-01-10 09:00:00.123"),
        **dict.fromkeys(
            [
                *INVALID_TIMESTAMPS,
                "2025-01-10",
                "1736499600",
                "2025-01-10 09:00:00.",
                "a.b",
            ]
        ),
    },
    text.strip: {"\t a b\u00a0\r\n": "a b", "\u3000": "", "\u200bx": "\u200bx"},
    text.upper: {"straße": "STRASSE", "é-i": "É-I", "": ""},
}

FREE_FORM_CASES = {
    **dict.fromkeys(
        [
            "  2025-1-10   9:00 ",
            "2025/01/10 09:00:00 UTC",
            "2025-01-10 12:00:00 +0300",
            "2025-01-10 12:00:00 MSK",
            "10 Jan 2025 11:00:00 CEST +0200",
            "2025-01-10 04:00:00 EST-05:00",
            "2025-01-10 09:00:00 +0000 UTC",
            "2025-01-10 14:30:00 +0530 IST",
            "2025-01-10T10:00:00+01:00[Europe/Paris]",
            "Fri Jan 10 2025 10:00:00 GMT+0100 (CET)",
            "10.1.2025, 10:00 CET",
            "Jan 10, 2025, 4:00 AM EST",
            "20250110T090000Z",
            "10.01.2025 09:00",
            "10-01-25 9am",
            "Fri, 10 Jan 2025 09:00:00 GMT",
            "10/Jan/2025:04:00:00 -0500",
            "Friday, January 10th, 2025 at 9:00 a.m.",
            "Fri Jan 10 09:00:00 2025",
            "2025-Jan-10 09:00",
            "1736499600123",
            "1736499600.5",
        ],
        NINE_O_CLOCK,
    ),
    "2025": at("2025-01-01"),
    "March 2025": at("2025-03-01"),
    "01/13/2025 12:15 am": at("2025-01-13 00:15"),
    "1 Feb 99 12 pm": at("1999-02-01 12:00"),
    "2025-01-10 13:00 pm": None,
}


@pytest.mark.parametrize("convert", CASES, ids=lambda convert: convert.__name__)
def test_conversions_return_expected_values(any_session, convert):
    actual = evaluate_expression(any_session, convert(F.col("text")), CASES[convert])
    assert_same_rows(actual.items(), CASES[convert].items())


def test_free_form_time_parses_fixed_and_free_form_formats(strained):
    expected = {
        **FIXED_FORMAT_CASES,
        **FREE_FORM_CASES,
        **dict.fromkeys(INVALID_TIMESTAMPS),
    }
    assert (
        evaluate_expression(strained, free_form_time(F.col("text"))["parsed"], expected)
        == expected
    )


def test_corrupted_timestamp_parsing_matches_python(strained):
    rng = Random(3)

    def corrupt(value: str) -> str:
        """Generate synthetic test input by inserting, replacing or deleting a random character."""
        position = rng.randrange(len(value))
        suffix_start = position + rng.choice([0, 1, 1, 1])
        return (
            value[:position]
            + rng.choice([*"0123456789" * 3, *" T:-+/.Z", ""])
            + value[suffix_start:]
        )

    inputs = {corrupt(value) for value in FIXED_FORMAT_CASES for _ in range(500)}
    expected = {raw: parse_timestamp_in_python(raw) for raw in inputs}
    assert (
        evaluate_expression(
            strained, conversions.timestamp_or_null(F.col("text")), inputs
        )
        == expected
    )

    valid_cases = {raw: timestamp for raw, timestamp in expected.items() if timestamp}
    assert (
        evaluate_expression(
            strained, free_form_time(F.col("text"))["parsed"], valid_cases
        )
        == valid_cases
    )


def parse_timestamp_in_python(raw: str) -> datetime | None:
    def make_parser(fmt: str):
        return lambda value: datetime.strptime(value, fmt)

    time_pattern = r"\d\d:\d\d:\d\d"
    parsers = {
        rf"\d{{4}}-\d\d-\d\d([ T]{time_pattern}(\.\d{{1,9}})?(Z|[+-]\d\d:[0-5]\d)?)?": (
            datetime.fromisoformat
        ),
        r"\d{9,10}": lambda value: datetime.fromtimestamp(int(value), UTC),
        r"\d{14}": lambda value: datetime.fromisoformat(f"{value[:8]}T{value[8:]}"),
        r"\d\d/\d\d/\d{4}": make_parser("%d/%m/%Y"),
        rf"\d\d/\d\d/\d{{4}} {time_pattern}": make_parser("%d/%m/%Y %H:%M:%S"),
        rf"\d\d [A-Z][a-z][a-z] \d{{4}} {time_pattern}": make_parser(
            "%d %b %Y %H:%M:%S"
        ),
    }
    for pattern, parse in parsers.items():
        if re.fullmatch(pattern, raw, re.ASCII):
            try:
                parsed = parse(raw)
            except ValueError:
                return None
            timestamp = parsed.replace(
                tzinfo=parsed.tzinfo or UTC, microsecond=0
            ).astimezone(UTC)
            return timestamp if 1970 <= timestamp.year <= 2105 else None
    return None
