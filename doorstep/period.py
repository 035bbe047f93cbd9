"""Inclusive date ranges."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Period:
    """A date range from ``first`` to ``last``, inclusive. ``None`` leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def month_of(cls, day: date) -> Period:
        return cls(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)

    def covers(self, date_col: str) -> Column:
        """Return a predicate for dates in the period. Null dates match only if neither bound is set."""
        predicate = lit(True)
        if self.first is not None:
            predicate &= col(date_col) >= self.first
        if self.last is not None:
            predicate &= col(date_col) <= self.last
        return predicate


ALL_DATES = Period()
