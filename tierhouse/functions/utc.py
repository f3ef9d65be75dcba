"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MAX_PUSHED_RANGES = 16

_EPOCH = date(1970, 1, 1)


def now() -> datetime:
    """Return the current time truncated to milliseconds, the precision of the landing tables."""
    timestamp = datetime.now(UTC)
    return timestamp.replace(microsecond=timestamp.microsecond // 1000 * 1000)


def day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(day(timestamp), "week")


def month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(day(timestamp), "month")


def month_number(date_col: Column | str) -> Column:
    """Return a date's month as a ``yyyyMM`` integer, such as 202506."""
    return F.year(date_col) * 100 + F.month(date_col)


def months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds between two timestamps, rounded towards negative infinity."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function("div", micros - F.pmod(micros, F.lit(1000)), F.lit(1000))


def explode_periods(date_col: Column | str) -> Column:
    """Explode a date into four ``(grain, period_start)`` rows: day, week, month and total."""
    period_starts = {
        "day": F.col(date_col) if isinstance(date_col, str) else date_col,
        "week": F.trunc(date_col, "week"),
        "month": F.trunc(date_col, "month"),
        "total": F.lit(None).cast("date"),
    }
    rows = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return F.inline(F.array(*rows))


def midnight(calendar_day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(calendar_day, time.min, UTC)


def is_in_days(date_col: Column | str, days: Collection[date | None]) -> Column:
    """Check whether a date is in ``days``, where None matches a null date. Never returns null."""
    epoch_days = [(d - _EPOCH).days for d in days if d is not None]
    epoch_day = F.unix_date(date_col)
    return F.when(epoch_day.isNull(), None in days).otherwise(
        epoch_day.isin(epoch_days)
    )


def on_days(timestamp_col: str, days: Collection[date | None]) -> Column:
    """Return a predicate for timestamps on any of ``days``, where None matches a null timestamp.

    Consecutive days are merged into range predicates that can be pushed down to Parquet statistics.
    If there are too many ranges, only the widest gaps split them and an exact date check is added.
    """
    column = F.col(timestamp_col)
    sorted_days = sorted(set(days) - {None})
    one_day = timedelta(days=1)
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(sorted_days)
        if next_day - prev_day > one_day
    ]
    widest_gaps = sorted(
        nlargest(MAX_PUSHED_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    range_starts = sorted_days[:1] + [start for _, start in widest_gaps]
    range_ends = [end for end, _ in widest_gaps] + sorted_days[-1:]
    ranges = (
        (column >= midnight(start)) & (column <= datetime.combine(end, time.max, UTC))
        for start, end in zip(range_starts, range_ends)
    )
    in_range = reduce(or_, ranges, column.isNull() if None in days else F.lit(False))
    return (
        in_range
        if len(widest_gaps) == len(gaps)
        else in_range & is_in_days(day(column), days)
    )
