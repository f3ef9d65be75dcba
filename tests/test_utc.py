from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.support import assert_same_rows, at, create_df
from tierhouse.functions import utc


def test_date_truncation_uses_utc_in_any_session(any_session):
    times = [
        at("2025-06-01"),
        at("2025-05-31 23:59:59.999"),
        at("1969-12-31 23:59:59.5"),
        None,
    ]
    df = create_df(any_session, "time timestamp", zip(times))
    assert_same_rows(
        df.select(utc.day("time"), utc.week("time"), utc.month("time")),
        [
            (date(2025, 6, 1), date(2025, 5, 26), date(2025, 6, 1)),
            (date(2025, 5, 31), date(2025, 5, 26), date(2025, 5, 1)),
            (date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1)),
            (None, None, None),
        ],
    )


def test_negative_durations_are_rounded_down(spark):
    times = at("2025-01-01"), at("2025-01-01 00:00:00.0015")
    diffs = utc.millis_between("a", "b"), utc.millis_between("b", "a")
    assert create_df(spark, "a timestamp, b timestamp", [times]).select(
        *diffs
    ).first() == (1, -2)


@pytest.mark.parametrize("offsets", [[], [5], [1, 2, 3, 40], range(0, 100, 2)], ids=str)
@pytest.mark.parametrize("null_day", [[], [None]], ids=str)
def test_on_days_matches_exactly_the_given_dates(strained, offsets, null_day):
    days = [date(2025, 1, 1) + timedelta(offset) for offset in offsets] + null_day
    midnights = [at("2025-01-01") + timedelta(offset) for offset in range(100)]
    times = [
        *midnights,
        *(midnight - timedelta(microseconds=1) for midnight in midnights),
        None,
    ]
    filtered = create_df(strained, "time timestamp", zip(times)).filter(
        utc.on_days("time", days)
    )
    assert_same_rows(
        filtered, [(time,) for time in times if (time and time.date()) in days]
    )
