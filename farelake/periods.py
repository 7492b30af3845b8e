"""Calendar months and wall-clock time ranges used to parameterize most jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import NamedTuple


class Period(NamedTuple):
    """A calendar month. As a tuple, it also serves as the partition key of a monthly table."""

    year: int
    month: int

    @classmethod
    def of(cls, day: date) -> Period:
        return cls(day.year, day.month)

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a month in YYYY-MM format."""
        return cls.of(datetime.strptime(text, "%Y-%m"))

    @property
    def start(self) -> datetime:
        return datetime(self.year, self.month, 1)

    @property
    def number(self) -> int:
        """Months since January of year 0."""
        return 12 * self.year + self.month - 1

    @property
    def following(self) -> Period:
        return Period(self.year + self.month // 12, self.month % 12 + 1)

    @property
    def folder(self) -> str:
        """The month's partition directory, relative to the landing zone."""
        return f"year={self.year:04d}/month={self.month:02d}"

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


@dataclass(frozen=True)
class TimeRange:
    """A half-open interval [start, end) of timezone-naive wall-clock times."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError(
                "Trip times are wall-clock times; give the range without a time zone"
            )
        if self.start >= self.end:
            raise ValueError(f"The range from {self.start} to {self.end} is empty")

    @classmethod
    def months(cls, first: Period, last: Period) -> TimeRange:
        """Create a range covering the full months from `first` to `last`, inclusive."""
        return cls(first.start, last.following.start)

    @property
    def first_day(self) -> date:
        return self.start.date()

    @property
    def last_day(self) -> date:
        return (self.end - timedelta.resolution).date()

    @property
    def periods(self) -> list[Period]:
        """The months that overlap the range, in order."""
        months = [Period.of(self.start)]
        while months[-1] < Period.of(self.last_day):
            months.append(months[-1].following)
        return months


# Default pickup time range covered by the consumption table.
DEFAULT_WINDOW = TimeRange.months(Period(2023, 1), Period(2023, 5))
