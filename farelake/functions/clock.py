"""Arithmetic on wall-clock timestamps (timestamp_ntz).

Spark's `date_trunc`, `timestamp_diff` and Python datetime literals apply a time zone conversion,
which shifts timestamps that fall in a DST gap. These helpers ignore the session time zone.
"""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

from farelake.periods import Period, TimeRange

MINUTE = 60
HOUR = 60 * MINUTE


def timestamp_sql(value: datetime) -> str:
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def timestamp(value: datetime) -> Column:
    return expr(timestamp_sql(value))


def within_sql(column: str, time_range: TimeRange) -> str:
    return f"({column} >= {timestamp_sql(time_range.start)} AND {column} < {timestamp_sql(time_range.end)})"


def within(column: str, time_range: TimeRange) -> Column:
    return expr(within_sql(column, time_range))


def within_months(column: str, months: Iterable[Period]) -> Column:
    predicates = [
        within_sql(column, TimeRange.months(month, month)) for month in months
    ]
    return expr(" OR ".join(predicates) or "FALSE")


def on_days(column: str, days: Iterable[date]) -> Column:
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"DATE({column}) IN ({date_literals})" if date_literals else "FALSE")


def seconds_between(start: str, end: str) -> Column:
    """Return fractional seconds between two timestamp columns, avoiding slow decimal arithmetic."""
    elapsed = f"({end} - {start})"
    fraction = f"({elapsed} - CAST(BIGINT({elapsed}) AS INTERVAL SECOND))"
    return expr(f"(BIGINT({elapsed}) * 1000000 + BIGINT({fraction} * 1000000)) / 1E6")


def slot(column: str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket. Indices increase with time."""
    return expr(
        f"BIGINT({column} - {timestamp_sql(datetime.min)}) DIV {bucket_seconds}"
    )


def hour_start(column: str) -> Column:
    return expr(
        f"timestampadd(HOUR, hour({column}), CAST(DATE({column}) AS TIMESTAMP_NTZ))"
    )


def iso_weekday(column: str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return expr(f"weekday({column}) + 1")


def explode_dates(time_range: TimeRange) -> Column:
    """Generate one row for each date that overlaps the time range."""
    return expr(
        f"explode(sequence(DATE '{time_range.first_day}', DATE '{time_range.last_day}'))"
    )


def month_index(year: str, month: str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return expr(f"12 * {year} + {month} - 1")


def split_month_index(index: str, aliases: tuple[str, str]) -> list[Column]:
    """Split a `month_index` into year and month columns with the given aliases."""
    year, month = aliases
    return [
        expr(f"INT({index} DIV 12) AS {year}"),
        expr(f"{index} % 12 + 1 AS {month}"),
    ]


def month_label(year: str, month: str) -> Column:
    """Format a year and month as YYYY-MM, or return null if the year is null."""
    return expr(
        f"IF({year} IS NULL, NULL, format_string('%04d-%02d', {year}, {month}))"
    )
