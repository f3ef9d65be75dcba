"""Lenient type conversions for raw strings: invalid values become 0 or null instead of raising.

Spark's casts are too permissive: they trim whitespace, accept ``'1.5d'`` as a number and add
today's date to a time-only string. Values are therefore validated with a regex before casting.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.text import matches

FIRST_YEAR, LAST_YEAR = 1970, 2105
_MAX_EPOCH_SECONDS = int(datetime(LAST_YEAR + 1, 1, 1, tzinfo=UTC).timestamp()) - 1

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_ID = r"\+?\d+"
_NUMBER = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_INFINITY = r"(?i:inf|infinity)"
_NAN = r"[+-]?(?i:nan)"

_DATE = r"\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d"
_ISO_TIME = (
    rf"{_DATE}[ T]{_TIME_OF_DAY}(?:\.\d{{1,9}})?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?"
)


def id_or_null(text: Column) -> Column:
    """Parse ASCII digits with an optional ``+`` as a bigint; null if invalid or on overflow."""
    return F.when(matches(text, _ID), text.try_cast("bigint"))


def id_or_zero(text: Column) -> Column:
    """Like :func:`id_or_null`, but map all invalid ids to the key 0."""
    return F.coalesce(id_or_null(text), F.lit(0))


def amount_or_null(text: Column) -> Column:
    """Parse a signed decimal with an optional exponent, or case-insensitive inf, infinity or nan."""
    return (
        F.when(matches(text, _NUMBER), text.try_cast("double"))
        .when(matches(text, rf"\+?{_INFINITY}"), float("inf"))
        .when(matches(text, f"-{_INFINITY}"), float("-inf"))
        .when(matches(text, _NAN), float("nan"))
    )


def amount_or_zero(text: Column) -> Column:
    """Like :func:`amount_or_null`, but default invalid amounts to 0."""
    return F.coalesce(amount_or_null(text), F.lit(0.0))


def date_or_null(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date; null if invalid or outside the years 1970 to 2105."""
    in_range = F.substring(text, 1, 4).between(str(FIRST_YEAR), str(LAST_YEAR))
    return F.when(matches(text, _DATE) & in_range, text.try_cast("date"))


def timestamp_or_null(text: Column) -> Column:
    """Parse a timestamp in one of the CSV source formats, truncated to seconds.

    ============================  ======================================================
    ``2025-01-10T09:00:00.5Z``    ``T`` or a space; time, fraction and offset optional
    ``1736499600``                epoch seconds, 9 or 10 digits
    ``20250110090000``            compact
    ``10/01/2025 09:00:00``       day first; time optional
    ``10 Jan 2025 09:00:00``      English month abbreviation
    ============================  ======================================================

    The time defaults to midnight and the offset to UTC. Other formats, invalid dates and
    timestamps outside the years 1970 to 2105 return null.
    """
    compact = F.regexp_replace(text, r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6")
    day_first = F.regexp_replace(text, r"(..)/(..)/(....)", "$3-$2-$1")
    month = F.find_in_set(F.substring(text, 4, 3), F.lit(",".join(MONTH_NAMES)))
    named_month = F.format_string(
        "%s-%s-%s %s",
        F.substring(text, 8, 4),
        month,
        F.substring(text, 1, 2),
        text.substr(13, 8),
    )
    local_time = (
        F.when(matches(text, _DATE), text)
        .when(matches(text, r"\d{14}"), compact)
        .when(matches(text, rf"\d\d/\d\d/\d{{4}}(?: {_TIME_OF_DAY})?"), day_first)
        .when(
            matches(text, rf"\d\d [A-Z][a-z][a-z] \d{{4}} {_TIME_OF_DAY}"), named_month
        )
    )
    seconds = (
        F.when(matches(text, _ISO_TIME), _iso_to_epoch_seconds(text))
        .when(matches(text, r"\d{9,10}"), text.try_cast("bigint"))
        .otherwise(epoch_seconds(local_time))
    )
    return F.timestamp_seconds(within_supported_years(seconds))


def event_time_or_null(text: Column) -> Column:
    """Parse an event timestamp, which must be an ISO date and time, truncated to milliseconds."""
    seconds = within_supported_years(
        F.when(matches(text, _ISO_TIME), _iso_to_epoch_seconds(text))
    )
    millis = F.rpad(F.regexp_extract(text, r"\.(\d{1,3})", 1), 3, "0").cast("int")
    return F.timestamp_millis(
        seconds * 1000 + F.when(text.contains("."), millis).otherwise(0)
    )


def epoch_seconds(local_time: Column) -> Column:
    """Parse ``year-month-day[ h:m:s]`` as UTC and return epoch seconds, or null if invalid."""
    return F.unix_timestamp(local_time.try_cast("timestamp_ntz"))


def within_supported_years(seconds: Column) -> Column:
    """Return the epoch seconds unchanged, or null if outside the years 1970 to 2105.

    The valid range is shifted to each bigint limit and back, so only out-of-range values overflow
    to null. Comparisons would inline the input expression, an entire parser, three times and make
    the generated code too large for the JVM to compile.
    """
    for shift in (-(2**63), 2**63 - 1 - _MAX_EPOCH_SECONDS):
        seconds = F.try_add(seconds, F.lit(shift)) - shift
    return seconds


def _iso_to_epoch_seconds(text: Column) -> Column:
    """Convert a string that is known to match the ISO pattern to epoch seconds."""
    sign = text.substr(-6, 1)
    offset = text.substr(-5, 2).try_cast("int") * 60 + text.substr(-2, 2).try_cast(
        "int"
    )
    utc_offset_minutes = (
        F.when(sign == "+", offset).when(sign == "-", -offset).otherwise(0)
    )
    return epoch_seconds(F.substring(text, 1, 19)) - utc_offset_minutes * 60
