"""Calendar month helpers. Each month is represented by its first day."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS_PER_YEAR = 12


def date_literal(day: date | None) -> Column:
    """Create a date literal without any time zone conversion."""
    return F.lit(day and day.isoformat()).cast("date")


def shift_month(month: date, offset: int) -> date:
    """Add ``offset`` months to a month. The offset may be negative."""
    years, index = divmod(month.month - 1 + offset, MONTHS_PER_YEAR)
    return date(month.year + years, index + 1, 1)


def truncate_to_month(timestamp: Column) -> Column:
    """Truncate a timestamp without a time zone to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def month_from_parts(year: Column, month: Column) -> Column:
    """Return the first day of a month, or null outside years 1 to 9999. Months 0 and 13 roll over."""
    total_months = F.try_add(F.try_multiply(year, F.lit(MONTHS_PER_YEAR)), month)
    min_months = date.min.year * MONTHS_PER_YEAR + 1
    max_months = date.max.year * MONTHS_PER_YEAR + 12
    return F.when(
        total_months.between(min_months, max_months),
        F.add_months(
            date_literal(date.min), (total_months - min_months).try_cast("int")
        ),
    )


def month_index(month: Column | str) -> Column:
    """Return a sequential index that increases by one each month."""
    return F.year(month) * MONTHS_PER_YEAR + F.month(month)


def days_in_month(month: Column | str) -> Column:
    return F.dayofmonth(F.last_day(month))


def month_sequence(first: Column, last: Column) -> Column:
    """Return an array of the months from ``first`` to ``last`` inclusive, or null if the range is empty."""
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months. Empty if either bound is ``None`` or ``first`` is after ``last``."""

    first: date | None
    last: date | None

    def __post_init__(self) -> None:
        if any(bound and bound.day != 1 for bound in (self.first, self.last)):
            raise ValueError(f"a month is given by its first day: {self}")

    @classmethod
    def of_year(cls, year: int) -> MonthRange:
        return cls(date(year, 1, 1), date(year, MONTHS_PER_YEAR, 1))

    def __len__(self) -> int:
        if self.first is None or self.last is None:
            return 0
        return max(
            0,
            (self.last.year - self.first.year) * MONTHS_PER_YEAR
            + self.last.month
            - self.first.month
            + 1,
        )

    def overlap(self, other: MonthRange) -> MonthRange:
        """Return the intersection of the two ranges."""
        if not self or not other:
            return MonthRange(None, None)
        return MonthRange(max(self.first, other.first), min(self.last, other.last))

    def head(self, count: int) -> MonthRange:
        """Return the first ``count`` months."""
        return (
            self
            if len(self) <= count
            else MonthRange(self.first, shift_month(self.first, count - 1))
        )

    @property
    def first_month(self) -> Column:
        return date_literal(self.first)

    @property
    def last_month(self) -> Column:
        return date_literal(self.last)

    def contains(self, month: Column) -> Column:
        return month.between(self.first_month, self.last_month)

    def months(
        self, since: Column | None = None, until: Column | None = None
    ) -> Column:
        """Return the months as an array, optionally clipped to per-row bounds. Null bounds are ignored."""
        if not self:
            return F.lit(None).cast("array<date>")
        return month_sequence(
            self.first_month if since is None else F.greatest(self.first_month, since),
            self.last_month if until is None else F.least(self.last_month, until),
        )
