"""Report parameters shared by the runnable jobs.

Jobs never read the wall clock: the reporting year, the chart range and the
``as_of`` instant are arguments with these defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

from orderlens.functions.periods import IST_OFFSET_MINUTES, DayRange, utc


@dataclass(frozen=True)
class ReportSettings:
    """Reporting year, operations chart range and the current instant."""

    year: DayRange = field(default_factory=lambda: DayRange.year(2026))
    chart: DayRange = field(default_factory=lambda: DayRange(date(2026, 12, 2), date(2026, 12, 31)))
    as_of: datetime = field(default_factory=lambda: utc(2026, 12, 31, 12, 0))
    offset_minutes: int = IST_OFFSET_MINUTES


DEFAULT = ReportSettings()
