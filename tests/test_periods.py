from datetime import UTC, date, datetime

import pytest

from farelake import Period, TimeRange


def test_period_parses_and_formats_year_month():
    assert Period.parse("2023-03") == (2023, 3)
    assert str(Period(2023, 3)) == "2023-03"
    assert Period(2023, 3).folder == "year=2023/month=03"
    with pytest.raises(ValueError):
        Period.parse("2023-13")


def test_month_range_spans_year_boundary():
    time_range = TimeRange.months(Period(2023, 11), Period(2024, 2))
    assert time_range.periods == [(2023, 11), (2023, 12), (2024, 1), (2024, 2)]
    assert (time_range.first_day, time_range.last_day) == (
        date(2023, 11, 1),
        date(2024, 2, 29),
    )


def test_time_range_end_is_exclusive():
    start = datetime(2023, 1, 20)
    assert TimeRange(start, datetime(2023, 2, 1)).periods == [(2023, 1)]
    assert TimeRange(start, datetime(2023, 2, 1, microsecond=1)).periods == [
        (2023, 1),
        (2023, 2),
    ]


def test_rejects_empty_and_timezone_aware_ranges():
    with pytest.raises(ValueError, match="empty"):
        TimeRange(datetime(2023, 1, 1), datetime(2023, 1, 1))
    with pytest.raises(ValueError, match="time zone"):
        TimeRange(datetime(2023, 1, 1, tzinfo=UTC), datetime(2023, 2, 1, tzinfo=UTC))
