"""Load windows, represented as half-open ranges of UTC days."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.dates import day_literal, utc_midnight

SLICE_DAYS = 2


def utc_today() -> date:
    """Return the current UTC date, regardless of the system time zone."""
    return datetime.now(UTC).date()


def parse_day(text: str | None) -> date:
    """Parse exactly eight ASCII digits as a ``yyyyMMdd`` date, or raise ``ValueError``."""
    if text is None or not re.fullmatch(r"[0-9]{8}", text):
        raise ValueError(f"expected a yyyyMMdd date, got {text!r}")
    return date.fromisoformat(text)


@dataclass(frozen=True)
class DayRange:
    """UTC days from ``start`` (inclusive, unbounded if ``None``) to ``end`` (exclusive)."""

    start: date | None
    end: date

    @classmethod
    def parse(cls, start: str | None, end: str | None) -> DayRange:
        """Parse two ``yyyyMMdd`` strings into a range; raise ``ValueError`` if either is invalid."""
        return cls(parse_day(start), parse_day(end))

    @classmethod
    def before(cls, end: date, days: int) -> DayRange:
        """Return the range of ``days`` days preceding ``end``."""
        return cls(end - timedelta(days), end)

    def __str__(self) -> str:
        return f"[{self.start or ''}, {self.end})"

    def __contains__(self, day: date) -> bool:
        return (self.start is None or self.start <= day) and day < self.end

    @property
    def is_empty(self) -> bool:
        """Whether the range is empty or inverted."""
        return self.start is not None and self.start >= self.end

    def slices(self, slice_days: int = SLICE_DAYS) -> list[DayRange]:
        """Split the range backwards from its end, newest first; the oldest slice may be shorter."""
        if self.start is None or slice_days < 1:
            raise ValueError(
                "slices need a range with a start and a length of at least one day"
            )
        return [
            DayRange.before(
                self.start + timedelta(remaining), min(slice_days, remaining)
            )
            for remaining in range((self.end - self.start).days, 0, -slice_days)
        ]

    def covers(self, timestamp: str) -> Column:
        """Build a range predicate on a timestamp column that can be pushed down to the scan."""
        before_end = F.col(timestamp) < utc_midnight(self.end)
        return (
            before_end & (F.col(timestamp) >= utc_midnight(self.start))
            if self.start
            else before_end
        )

    def covers_day(self, day: str) -> Column:
        """Build a range predicate on a date column."""
        before_end = F.col(day) < day_literal(self.end)
        return (
            before_end & (F.col(day) >= day_literal(self.start))
            if self.start
            else before_end
        )
