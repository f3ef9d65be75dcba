"""Strict JSON parsing for string columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.binding import let
from tierhouse.functions.text import matches

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Sentinels used to wrap and tag the input. They are random so that input cannot spoof them.
_ITEMS, _END, _NUMBER_TAG = (f"~{token_hex(8)}" for _ in range(3))
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_SURROGATE_PAIR = r"\\uD[89AB]\p{XDigit}{2}\\uD[C-F]\p{XDigit}{2}"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Matches the next number outside a string literal, unless it is in key position.
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER})(?!\s*+:)'

# Matches a flat object whose values are numbers or strings without escape sequences.
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_MEMBER = f"{_PLAIN_STRING}: ?+(?:{_PLAIN_STRING}|{_NUMBER})"
_PLAIN_OBJECT = rf"\{{{_PLAIN_MEMBER}(?:, ?+{_PLAIN_MEMBER})*+\}}"


def parse_object_fields(text: Column, keys: Iterable[str]) -> Column:
    """Extract top-level ``keys`` as a struct of strings; null unless the input is one JSON object.

    Strings are unescaped. Other values are returned as compact JSON with numbers exactly as
    written. To preserve their formatting, numbers pass through the parser as tagged strings.
    """
    keys = list(keys)
    fields_ddl = ", ".join(f"`{key}`: string" for key in (*keys, _END))
    tagged = F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_TAG}$2~"')

    def untag_numbers(value: Column) -> Column:
        restored = F.regexp_replace(value, f'"?{_NUMBER_TAG}([^~]*+)~"?', "$1")
        return F.when(value.contains(_NUMBER_TAG), restored).otherwise(value)

    def select_fields(parsed: Column) -> Column:
        return F.when(
            parsed.isNotNull(),
            F.struct(*(untag_numbers(parsed[k]).alias(k) for k in keys)),
        )

    return _parse_single_object(tagged, f"struct<{fields_ddl}>", select_fields)


def parse_flat_object_fields(text: Column, keys: Sequence[str]) -> Column:
    """Like :func:`parse_object_fields`, with a fast path for small, flat objects without escapes.

    Parser startup dominates the cost for such objects. Every quote in them delimits a string, so
    values can be extracted as substrings after their keys. Other input falls back to the parser.
    """

    def extract_value(key: str) -> Column:
        remainder = F.ltrim(F.substring_index(text, f'"{key}":', -1))
        string = F.substring_index(F.substring_index(remainder, '"', 2), '"', -1)
        number = F.substring_index(F.substring_index(remainder, ",", 1), "}", 1)
        value = F.when(remainder.startswith('"'), string).otherwise(number)
        return F.when(text.contains(f'"{key}":'), value).alias(key)

    is_plain = matches(text, _PLAIN_OBJECT)
    return F.when(is_plain, F.struct(*map(extract_value, keys))).otherwise(
        parse_object_fields(text, keys)
    )


def value_types(text: Column) -> Column:
    """Return an array of top-level ``(key, type)`` structs; null unless given one JSON object."""
    # Tag strings first: "7" and 7 are indistinguishable once parsed with a string schema.
    tagged = F.regexp_replace(text, _STRING_LITERAL, '"s$1"')

    def infer_entry_type(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        type_name = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("key"), type_name.alias("type")
        )

    return F.transform(
        _parse_single_object(tagged, "map<string, string>", F.map_entries),
        infer_entry_type,
    )


def restore_unicode_characters(field: Column, key: str, text: Column) -> Column:
    """Unescape surrogate pairs in a field extracted from ``text`` by :func:`parse_object_fields`.

    When serializing nested values, Spark escapes characters above U+FFFF, such as emoji, as
    surrogate pairs. This decodes them in objects and arrays and leaves string fields unchanged.
    """
    is_string = F.exists(
        value_types(text),
        lambda entry: (entry["key"] == key) & (entry["type"] == "string"),
    )
    tokens = F.regexp_extract_all(
        field, F.lit(rf"{_SURROGATE_PAIR}|\\.|[^\\]+"), F.lit(0)
    )

    def unescape(token: Column) -> Column:
        character = F.get_json_object(F.concat(F.lit('"'), token, F.lit('"')), "$")
        return F.when(token.startswith("\\uD"), character).otherwise(token)

    restored = F.when(is_string, field).otherwise(
        F.array_join(F.transform(tokens, unescape), "")
    )
    return F.when(field.contains("\\uD"), restored).otherwise(field)


def _parse_single_object(
    text: Column, schema: str, transform: Callable[[Column], Column]
) -> Column:
    """Parse a string that must be exactly one JSON object, and apply ``transform`` to the result.

    ``from_json`` ignores trailing content after the first value. Wrapping the input in an array,
    followed by an end sentinel, forces the parser to consume all of it.
    """
    wrapped = F.concat(F.lit(f'{{"{_ITEMS}":['), text, F.lit(f',{{"{_END}":""}}]}}'))

    def unwrap_object(parsed: Column) -> Column:
        items = parsed[_ITEMS]
        reached_end = (F.size(items) == 2) & F.get(items, 1)[_END].isNotNull()
        return F.when(
            parsed["broken"].isNull() & reached_end, transform(F.get(items, 0))
        )

    wrapper_schema = f"`{_ITEMS}` array<{schema}>, broken string"
    return let(
        F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap_object
    )
