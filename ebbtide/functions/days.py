"""Date utilities: folder names, date ranges around a watch day, and gaps between dates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

Day = date | str

FOLDER_PATTERN = "yyyy/MM/dd"
SECONDS_PER_DAY = 86_400
UTC = "UTC"

# Larger values overflow Spark's microsecond timestamp representation.
_MAX_TIMESTAMP_SECONDS = 9 * 10**12


def parse_day(day: Day) -> date:
    """Parse a date in yyyy/MM/dd or yyyy-MM-dd format."""
    if isinstance(day, date):
        return date(day.year, day.month, day.day)
    try:
        return datetime.strptime(day.replace("-", "/"), "%Y/%m/%d").date()
    except ValueError:
        raise ValueError(f"{day!r} is not a day written as {FOLDER_PATTERN}") from None


def day_folder(day: Day) -> str:
    """Format a date as a yyyy/MM/dd folder name."""
    return parse_day(day).isoformat().replace("-", "/")


def add_days(day: Day, days: int) -> date:
    return parse_day(day) + timedelta(days=days)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`; empty if `last` is before `first`."""

    first: date
    last: date

    @classmethod
    def of(cls, first: Day, last: Day) -> DayRange:
        return cls(parse_day(first), parse_day(last))

    @classmethod
    def before(cls, watch_day: Day, period: int) -> DayRange:
        """Return the look-back window: `period` days ending the day before the watch day."""
        return cls.starting(add_days(watch_day, -period), period)

    @classmethod
    def starting(cls, watch_day: Day, period: int) -> DayRange:
        """Return the look-ahead window: `period` days starting on the watch day."""
        if period < 1:
            raise ValueError(f"a period must be at least 1 day, not {period}")
        return cls(parse_day(watch_day), add_days(watch_day, period - 1))

    @classmethod
    def around(cls, watch_day: Day, period: int, label_period: int) -> DayRange:
        """Return the range spanning both the look-back and look-ahead windows."""
        return cls(
            cls.before(watch_day, period).first,
            cls.starting(watch_day, label_period).last,
        )

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def __iter__(self) -> Iterator[date]:
        return (add_days(self.first, offset) for offset in range(len(self)))

    def chunks(self, max_days: int) -> list[DayRange]:
        """Split the range into consecutive chunks of at most `max_days` days."""
        return [
            DayRange(first, min(add_days(first, max_days - 1), self.last))
            for first in list(self)[::max_days]
        ]

    def covers(self, day: Column | str) -> Column:
        """Return whether a date column is in the range, in a form that supports predicate pushdown."""
        return (F.col(day) if isinstance(day, str) else day).between(
            self.first, self.last
        )

    def as_array(self) -> Column:
        """Return the dates as an array column that can be exploded into a date spine."""
        if not self:
            return F.array().cast("array<date>")
        return F.sequence(F.lit(self.first), F.lit(self.last))


def epoch_day(millis: Column | str, zone: str = UTC) -> Column:
    """Convert epoch milliseconds to a date in `zone`, regardless of the session time zone.

    Milliseconds are first truncated toward zero to seconds, so the "unknown" sentinel -1 maps to 1970-01-01 in UTC.
    """
    seconds = F.call_function("div", millis, F.lit(1000))
    if zone != UTC:
        instant = F.timestamp_seconds(
            F.when(F.abs(seconds) < _MAX_TIMESTAMP_SECONDS, seconds)
        )
        seconds = F.unix_seconds(F.from_utc_timestamp(instant, zone))
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def distinct_days(day: Column | str) -> Column:
    """Collect distinct dates in ascending order.

    The set is built map-side and holds one entry per date, regardless of the number of rows in the group.
    """
    return F.sort_array(F.collect_set(day))


def day_gaps(days: Column | str) -> Column:
    """Return the gaps in days between consecutive dates in an ascending array."""
    num_gaps = F.greatest(F.size(days) - 1, F.lit(0))
    return F.zip_with(
        F.slice(days, 2, num_gaps),
        F.slice(days, 1, num_gaps),
        lambda end, start: F.datediff(end, start),
    )
