"""Bitmap aggregation of a user's active days over a known set of dates."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbtide.functions.days import DayRange

# Number of bits in a bigint, excluding the sign bit.
DAYS_PER_WORD = 63


@dataclass(frozen=True)
class DayBitmap:
    """Builds and queries bitmap strings, where '1001' means active on the first and fourth day of `days`.

    The aggregation state is one bit per day for each group. Unlike a set of dates, it is fixed-width, so the
    aggregation runs in Spark's generated code, as do the string functions that query the bitmap.
    """

    days: DayRange

    def aggregate(self, day: Column | str) -> Column:
        """Aggregate a date column into a bitmap string, ignoring null and out-of-range dates."""
        return F.concat(
            *[
                F.lpad(F.bin(_aggregate_day_bits(chunk, day)), len(chunk), "0")
                for chunk in self.days.chunks(DAYS_PER_WORD)
            ]
        )

    def has(self, bitmap_col: str, day: Column | str) -> Column:
        """Return whether the bit for `day` is set. `day` must be in the range."""
        return F.substr(bitmap_col, self._position(day), F.lit(1)) == "1"

    def count(self, bitmap_col: str, first_day: Column | str, num_days: int) -> Column:
        """Count active days in a window of `num_days` starting at `first_day`, which must be in the range."""
        return F.length(
            F.replace(
                F.substr(bitmap_col, self._position(first_day), F.lit(num_days)),
                F.lit("0"),
            )
        )

    def first_day(self, bitmap_col: str) -> Column:
        """Return the earliest active day. At least one bit must be set."""
        return F.date_add(F.lit(self.days.first), F.instr(bitmap_col, "1") - 1)

    def days_to_next(self, bitmap_col: str, day: Column | str) -> Column:
        """Return the number of days from an in-range `day` to the next active day, or null if there is none."""
        return F.nullif(
            F.instr(F.substr(bitmap_col, self._position(day) + 1), "1"), F.lit(0)
        )

    def _position(self, day: Column | str) -> Column:
        return F.datediff(day, F.lit(self.days.first)) + 1


def collect_days_among(day: Column | str, candidate_days: Iterable[date]) -> Column:
    """Collect distinct dates in ascending order. The column must contain only `candidate_days`."""

    def collect_active_days(chunk: DayRange) -> Column:
        bits = _aggregate_day_bits(chunk, day)
        return F.filter(
            chunk.as_array(),
            lambda _, index: F.getbit(bits, len(chunk) - 1 - index) == 1,
        )

    return F.concat(
        F.array().cast("array<date>"),
        *map(collect_active_days, _word_ranges(candidate_days))
    )


def count_days_among(day: Column | str, candidate_days: Iterable[date]) -> Column:
    """Count distinct dates. The column must contain only `candidate_days`."""
    return sum(
        (
            F.bit_count(_aggregate_day_bits(chunk, day))
            for chunk in _word_ranges(candidate_days)
        ),
        F.lit(0),
    )


def _word_ranges(days: Iterable[date]) -> list[DayRange]:
    """Group dates into ranges that each fit in one bigint word. Gaps between ranges use no bits."""
    chunks: list[DayRange] = []
    for day in sorted(days):
        first = (
            chunks.pop().first
            if chunks and (day - chunks[-1].first).days < DAYS_PER_WORD
            else day
        )
        chunks.append(DayRange(first, day))
    return chunks


def _aggregate_day_bits(chunk: DayRange, day: Column | str) -> Column:
    """Aggregate dates into a bitmask with one bit per day of `chunk`. The last day is the least significant bit."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.datediff(F.lit(chunk.last), day)
    )
    return F.bit_or(F.when(chunk.covers(day), bit).otherwise(0))
