"""Best-effort parsing of timestamps in common formats.

Each format is a regex with named groups for the date and time parts. The first full match
normalizes the string to a fixed list of parts, which a single expression converts to a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.binding import let
from tierhouse.functions.conversions import (
    MONTH_NAMES,
    epoch_seconds,
    timestamp_or_null,
    within_supported_years,
)
from tierhouse.functions.text import matches, strip

# UTC offsets in hours for time zone abbreviations with one widely accepted meaning.
ZONE_OFFSET_HOURS = {
    "pst": -8,
    "pdt": -7,
    "mst": -7,
    "mdt": -6,
    "cst": -6,
    "cdt": -5,
    "est": -5,
    "edt": -4,
    "z": 0,
    "ut": 0,
    "utc": 0,
    "gmt": 0,
    "cet": 1,
    "cest": 2,
    "eet": 2,
    "eest": 3,
    "msk": 3,
    "msd": 4,
    "jst": 9,
}

_PARTS = (
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "second",
    "half",
    "zone",
    "sign",
    "hh",
    "mm",
)

_WEEKDAY = (
    r"(?:(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?[.,]? )?"
)
_MONTH_NAME = (
    r"(?<month>jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    r"|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)\.?"
)
_DAY = r"(?<day>\d\d?)(?:st|nd|rd|th)?"
_YEAR = r"(?<year>\d{4}|\d\d)"
# A time zone name next to an explicit offset is ignored, so any name is accepted there.
_ZONE = (
    rf" ?(?:(?<zone>{'|'.join(ZONE_OFFSET_HOURS)})|(?![ap]m)[a-z]{{2,5}}(?= ?[+-]))?"
    r"(?: ?(?<sign>[+-])(?<hh>[01]?\d|2[0-3])(?::?(?<mm>[0-5]\d))?(?: (?![ap]m)[a-z]{2,5})?)?"
    r"(?: \([a-z ]+\)|(?<=z|[+-]\d\d:?\d\d|[+-]\d\d)\[[\w/+-]+\])?"
)
_TIME_OF_DAY = (
    r"(?<hour>\d\d?)(?=:| ?[ap])(?::(?<minute>\d\d?)(?::(?<second>\d\d?)(?:[.,]\d+)?)?)?"
    rf"(?: ?(?<half>[ap])\.?m\.?)?{_ZONE}"
)
_OPTIONAL_TIME_SUFFIX = rf"(?:(?:[t_:]|,? (?:at )?){_TIME_OF_DAY})?"

# Patterns are tried in order, so ambiguous dates are parsed as day first.
NOTATIONS = {
    "year_first": rf"(?<year>\d{{4}})[-/.](?<month>\d\d?)(?:[-/.](?<day>\d\d?){_OPTIONAL_TIME_SUFFIX})?",
    "compact": (
        r"(?<year>\d{4})(?:(?<month>\d\d)(?:(?<day>\d\d)(?:[t _-]?(?<hour>\d\d):?(?<minute>\d\d)"
        rf"(?::?(?<second>\d\d)(?:[.,]\d+)?)?{_ZONE})?)?)?"
    ),
    "day_first": rf"{_WEEKDAY}(?<day>\d\d?)[-/.](?<month>0?\d|1[0-2])[-/.]{_YEAR}{_OPTIONAL_TIME_SUFFIX}",
    "month_first": rf"{_WEEKDAY}(?<month>\d\d?)[-/.](?<day>\d\d)[-/.]{_YEAR}{_OPTIONAL_TIME_SUFFIX}",
    "day_month_name": (
        rf"{_WEEKDAY}{_DAY}(?:[-/]|\.? (?:of )?)?{_MONTH_NAME},?[-/ ]?{_YEAR}{_OPTIONAL_TIME_SUFFIX}"
    ),
    "month_name_day": (
        rf"{_WEEKDAY}{_MONTH_NAME}(?:[-/ ]{_DAY})?,?[-/ ](?<year>\d{{4}}){_OPTIONAL_TIME_SUFFIX}"
    ),
    "year_month_name": rf"(?<year>\d{{4}})[-/ ]{_MONTH_NAME}[-/ ]{_DAY}{_OPTIONAL_TIME_SUFFIX}",
    "year_last": rf"{_WEEKDAY}{_MONTH_NAME} {_DAY} {_TIME_OF_DAY} (?<year>\d{{4}})",
}
# Epoch time in seconds (with an optional fraction), milliseconds, microseconds or nanoseconds.
_EPOCH = r"\d{9,10}(?:\.\d+)?|\d{13}|\d{16}|\d{19}"


def free_form_time(text: Column) -> Column:
    """Return a struct of the ``parsed`` timestamp, truncated to seconds, and its ``notation``.

    Accepts every format of :func:`tierhouse.functions.conversions.timestamp_or_null`, plus email,
    web log and ``date`` formats, month and weekday names, ordinals, two-digit years (1970 to
    2069), am/pm, time zone abbreviations and extra whitespace. Missing parts default to their
    earliest value. A time without a date parses to null so that results do not depend on the run
    date. An explicit offset takes precedence over a time zone name.
    """
    normalized = F.lower(
        F.collate(F.regexp_replace(strip(text), r"(?U)\s+", " "), "UNICODE")
    )
    return let(F.collate(normalized, "UTF8_BINARY"), _read)


def best_effort_time(text: Column) -> Column:
    """Parse a timestamp in any common format, trying the five cheaper fixed formats first."""
    return F.coalesce(timestamp_or_null(text), free_form_time(text)["parsed"])


def _read(text: Column) -> Column:
    is_epoch = matches(text, _EPOCH)
    notation = F.when(is_epoch, "epoch")
    delimited_parts = F.when(is_epoch, None)
    for name, pattern in NOTATIONS.items():
        template = "|".join(
            f"${{{part}}}" if f"<{part}>" in pattern else "" for part in _PARTS
        )
        is_match = matches(text, pattern)
        notation = notation.when(is_match, name)
        delimited_parts = delimited_parts.when(
            is_match, F.regexp_replace(text, rf"\A(?:{pattern})\z", template)
        )
    whole_seconds = F.regexp_extract(text, r"\d{9,10}", 0).try_cast("bigint")
    seconds = F.when(is_epoch, whole_seconds).otherwise(
        let(F.split(delimited_parts, r"\|"), _parts_to_epoch_seconds)
    )
    parsed = F.timestamp_seconds(within_supported_years(seconds))
    return F.struct(parsed.alias("parsed"), notation.alias("notation"))


def _parts_to_epoch_seconds(parts: Column) -> Column:
    fields = {name: parts[index] for index, name in enumerate(_PARTS)}

    def get_int(name: str, default: int = 0) -> Column:
        # Check for empty first: most parts are missing, and each failed cast throws internally.
        return F.when(fields[name] == "", default).otherwise(
            fields[name].try_cast("int")
        )

    year = F.when(F.length(fields["year"]) == 4, get_int("year")).otherwise(
        1970 + (get_int("year") + 30) % 100
    )
    named_month = F.find_in_set(
        fields["month"].substr(1, 3), F.lit(",".join(MONTH_NAMES).lower())
    )
    month = F.when(named_month > 0, named_month).otherwise(get_int("month", 1))
    hour = F.when(fields["half"] == "", get_int("hour")).when(
        get_int("hour").between(1, 12),
        get_int("hour") % 12 + F.when(fields["half"] == "p", 12).otherwise(0),
    )
    local_time = F.format_string(
        "%s-%s-%s %s:%s:%s",
        year,
        month,
        get_int("day", 1),
        hour,
        get_int("minute"),
        get_int("second"),
    )
    zone_offsets = F.map_from_arrays(
        F.lit(list(ZONE_OFFSET_HOURS)), F.lit(list(ZONE_OFFSET_HOURS.values()))
    )
    zone_hours = F.coalesce(F.try_element_at(zone_offsets, fields["zone"]), F.lit(0))
    offset = (get_int("hh") * 60 + get_int("mm")) * F.when(
        fields["sign"] == "-", -1
    ).otherwise(1)
    utc_offset_minutes = F.when(fields["sign"] == "", zone_hours * 60).otherwise(offset)
    return epoch_seconds(local_time) - utc_offset_minutes * 60
