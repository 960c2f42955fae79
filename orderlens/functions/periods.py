"""Reporting days and ranges.

Reports cut days at a fixed UTC offset (India Standard Time, UTC+05:30, by
default). Days are computed from epoch seconds, so the result does not depend
on the session time zone and stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, functions as F

IST_OFFSET_MINUTES = 330
SECONDS_PER_DAY = 86400


def local_date(ts: Column, offset_minutes: int = IST_OFFSET_MINUTES) -> Column:
    """Calendar date of an instant at a fixed UTC offset."""
    seconds = F.unix_seconds(ts) + F.lit(offset_minutes * 60)
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def day_key(d: Column) -> Column:
    """``yyyy-MM-dd`` text of a date."""
    return F.date_format(d, "yyyy-MM-dd")


def day_label(d: Column) -> Column:
    """``dd MMM`` text of a date, as shown on chart axes."""
    return F.date_format(d, "dd MMM")


@dataclass(frozen=True)
class DayRange:
    """Whole local days ``first..last`` (both included) at a fixed UTC offset."""

    first: date
    last: date
    offset_minutes: int = IST_OFFSET_MINUTES

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(f"range ends before it starts: {self.first} > {self.last}")

    @property
    def start(self) -> datetime:
        """First instant of the range, as an aware UTC datetime."""
        midnight = datetime(self.first.year, self.first.month, self.first.day, tzinfo=timezone.utc)
        return midnight - timedelta(minutes=self.offset_minutes)

    @property
    def end(self) -> datetime:
        """First instant after the range (exclusive bound)."""
        nxt = self.last + timedelta(days=1)
        midnight = datetime(nxt.year, nxt.month, nxt.day, tzinfo=timezone.utc)
        return midnight - timedelta(minutes=self.offset_minutes)

    @property
    def n_days(self) -> int:
        return (self.last - self.first).days + 1

    def contains(self, ts: Column) -> Column:
        """``start <= ts < end``."""
        return (ts >= F.lit(self.start)) & (ts < F.lit(self.end))

    def contains_date(self, d: Column) -> Column:
        return (d >= F.lit(self.first)) & (d <= F.lit(self.last))

    def local_date(self, ts: Column) -> Column:
        return local_date(ts, self.offset_minutes)

    @classmethod
    def year(cls, year: int, offset_minutes: int = IST_OFFSET_MINUTES) -> "DayRange":
        return cls(date(year, 1, 1), date(year, 12, 31), offset_minutes)


def coalesce_in_range(first: Column, second: Column, start: datetime, end: datetime) -> Column:
    """``coalesce(first, second)`` in ``[start, end)``, written so the scan can use it.

    A filter on ``coalesce`` does not reach a Parquet scan; the expanded form
    ``(first in range) OR (first IS NULL AND second in range)`` does, so row
    groups outside the range are skipped by their statistics.
    """
    s, e = F.lit(start), F.lit(end)
    return ((first >= s) & (first < e)) | (first.isNull() & (second >= s) & (second < e))


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)
