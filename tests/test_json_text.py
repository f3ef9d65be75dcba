"""Test strict JSON parsing against Python's json module."""

from __future__ import annotations

import json
from math import inf
from random import Random

from pyspark.sql import functions as F

from tests.support import evaluate_expression, assert_same_rows, create_df
from tierhouse.functions import json_text
from tierhouse.models.silver import with_properties

OBJECTS = [
    '{"page":"/a","product_id":"SKU-1"}',
    ' {"page": "a\\"b\\\\", "n": -1.5e3, "on": true, "off": null}\n',
    '{"tags":[1,{"page":"inner"}],"p\\u0061ge":"\\u00e9","more":{"k":"}"}}',
    '{"a": "page", ":": ",}", "n": 120.25, "page": " é:", "m": -70}',
    "{}",
]
TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def generate_corrupted_json() -> set[str]:
    """Generate synthetic JSON inputs: valid objects, edge cases and random corruptions."""
    rng = Random(5)
    inputs = {
        *OBJECTS,
        "",
        "null",
        '"x"',
        '""',
        "[{}]",
        "{},{}",
        '{}],"x":[{}',
        '{"n":NaN}',
    }
    inputs |= {
        '{}],"items":[{"page":"B"}',
        '{"page":"A"},{"~end":""}]} junk',
        '{1.5:"page"}',
    }
    for text in OBJECTS * 1_500:
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(text) + 1)
            replacement = rng.choice([*"{}[]\"',:\\ \n\t0x", "", ""])
            text = (
                text[:position]
                + replacement
                + text[position + rng.choice([0, 1, 1, 99]) :]
            )
        inputs.add(text)
    return inputs


def parse_object_in_python(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_parser_accepts_only_a_single_valid_object(spark):
    actual = evaluate_expression(
        spark,
        json_text.parse_object_fields(F.col("text"), ["page"]),
        generate_corrupted_json(),
    )
    for text, fields in actual.items():
        expected = parse_object_in_python(text)
        assert (fields is None) == (expected is None), text
        assert fields is None or fields["page"] == expected.get("page"), text


def test_flat_object_extraction_matches_full_parser(spark):
    text_col = F.col("text")
    keys = ["page", "product_id", "n", "m"]
    inputs = {
        *generate_corrupted_json(),
        '{"page":"first","page":"last"}',
        '{"n":-0}',
        '{"n":1.50}',
        None,
    }
    expected = evaluate_expression(
        spark, json_text.parse_object_fields(text_col, keys), inputs
    )
    assert (
        evaluate_expression(
            spark, json_text.parse_flat_object_fields(text_col, keys), inputs
        )
        == expected
    )


def test_value_types_reports_only_top_level_keys(spark):
    actual = evaluate_expression(
        spark, json_text.value_types(F.col("text")), generate_corrupted_json()
    )
    for text, entries in actual.items():
        values = parse_object_in_python(text) or {}
        expected = {
            key: TYPE_NAMES.get(type(value), "number") for key, value in values.items()
        }
        assert {
            entry["key"]: entry["type"] for entry in entries or []
        } == expected, text


def test_properties_fall_back_to_empty_and_zero(spark):
    expected = [
        ('{"product_id":" a ","page":"/","revenue":12.50}', " a ", "/", 12.5),
        (
            '{"product_id":98765432109876543210,"revenue":"1e2"}',
            "98765432109876543210",
            "",
            100.0,
        ),
        ('{"Product_ID":"a","page":null,"revenue":" 2"}', "", "", 0.0),
        ('{"inner":{"page":"/"},"revenue":[1]}', "", "", 0.0),
        ('{"revenue":-1e999}', "", "", -inf),
        ('{"revenue":1e999,"page":"/Infinity"}', "", "/Infinity", inf),
        ('{"revenue":1e999,"page":"\\/Infinity"}', "", "/Infinity", inf),
        ('{"revenue":"\\"Infinity\\""}', "", "", 0.0),
        ("{'page':'/'}", "", "", 0.0),
    ]
    input_df = create_df(spark, "properties string", (row[:1] for row in expected))
    actual_df = with_properties(input_df).select(
        "properties", "product_id", "page_path", "revenue"
    )
    assert_same_rows(actual_df, expected)


def test_numeric_literals_are_preserved(spark):
    numbers = [
        "1e999",
        "0.1234567890123456789012",
        "12345678.0",
        "-0",
        "1.50",
        "2E+3",
        "-7",
    ]
    expected = {
        f'{{"a": "1.0\\"", "n": {number}}}': {"n": number} for number in numbers
    }
    nested = f'{{"k":[{",".join(numbers)}],"1.0":"2.0~"}}'
    expected[f'{{"n": {nested.replace(",", " , ")}}}'] = {"n": nested}
    assert (
        evaluate_expression(
            spark, json_text.parse_object_fields(F.col("text"), ["n"]), expected
        )
        == expected
    )


def test_large_document_is_parsed_without_truncation(spark):
    text = json.dumps({"trace": 'x"\\' * 100_000, "page": "/last"})
    actual = evaluate_expression(
        spark, json_text.parse_object_fields(F.col("text"), ["page"]), [text, text[:-1]]
    )
    assert actual == {text: {"page": "/last"}, text[:-1]: None}
    assert (
        len(
            evaluate_expression(spark, json_text.value_types(F.col("text")), [text])[
                text
            ]
        )
        == 2
    )
