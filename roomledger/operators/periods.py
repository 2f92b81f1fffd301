"""Periods: date ranges, month windows, presets and the month spine.

A period is a driver-side value (two optional dates) turned into a Column predicate
on the bare date column, so Catalyst can push the bounds into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class DateField(str, Enum):
    """Which booking date selects and buckets bookings."""

    created = "created"
    checkin = "checkin"

    @property
    def column(self) -> str:
        return "created_at" if self is DateField.created else "checkin_date"

    @classmethod
    def parse(cls, value: "DateField | str") -> "DateField":
        """Accept the enum, its value, or the column name it stands for."""
        if isinstance(value, DateField):
            return value
        for member in cls:
            if value in (member.value, member.column):
                return member
        raise ValueError(f"unknown date field: {value!r}")


class MonthWindow(str, Enum):
    """Named month windows of the monthly reports."""

    this_year = "this_year"
    last_12_months = "last_12_months"


class ReversedRange(ValueError):
    """Raised in strict mode when ``date_from`` is after ``date_to``."""


@dataclass(frozen=True)
class Period:
    """Inclusive day range; either end may be open (``None``)."""

    date_from: dt.date | None = None
    date_to: dt.date | None = None

    def normalized(self, strict: bool = False, as_of: dt.date | None = None) -> "Period":
        """Swap reversed bounds, or raise :class:`ReversedRange` when ``strict``.

        In strict mode with ``as_of``, a bound after the end of ``as_of``'s month is also
        rejected, as the dashboard's date picker does.
        """
        if strict and as_of is not None:
            limit = last_day_of_month(as_of)
            for bound in (self.date_from, self.date_to):
                if bound is not None and bound > limit:
                    raise ValueError(f"{bound} is after the current month ({limit})")
        if self.date_from and self.date_to and self.date_from > self.date_to:
            if strict:
                raise ReversedRange(f"{self.date_from} is after {self.date_to}")
            return Period(self.date_to, self.date_from)
        return self

    @property
    def is_open(self) -> bool:
        return self.date_from is None and self.date_to is None


def add_months(day: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` after the month of ``day``."""
    index = day.year * 12 + day.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


def last_day_of_month(day: dt.date) -> dt.date:
    return add_months(day, 1) - dt.timedelta(days=1)


def current_month(as_of: dt.date) -> Period:
    """The whole calendar month containing ``as_of``, days after it included."""
    first = dt.date(as_of.year, as_of.month, 1)
    return Period(first, last_day_of_month(first))


def previous_month(as_of: dt.date) -> Period:
    """The whole calendar month before the month of ``as_of``."""
    first = add_months(as_of, -1)
    return Period(first, last_day_of_month(first))


def month_window(window: MonthWindow | str, as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First and last month (first days) of a named window ending in ``as_of``'s month."""
    window = MonthWindow(window)
    last = dt.date(as_of.year, as_of.month, 1)
    first = dt.date(as_of.year, 1, 1) if window is MonthWindow.this_year else add_months(last, -11)
    return first, last


def window_period(first_month: dt.date, last_month: dt.date) -> Period:
    """The day range covered by whole months ``first_month`` .. ``last_month``."""
    return Period(first_month, last_day_of_month(last_month))


def _ts_literal(day: dt.date) -> Column:
    return F.lit(day.isoformat() + " 00:00:00").cast("timestamp_ntz")


def in_period(c: Column, period: Period, timestamp: bool) -> Column:
    """``from 00:00 <= c < (to + 1 day) 00:00``; a NULL ``c`` matches only an open period.

    ``timestamp`` tells whether ``c`` is a wall-clock timestamp or a date. The bounds
    are literals on the bare column, so they reach the Parquet scan.
    """
    cond = F.lit(True)
    if period.date_from is not None:
        lo = _ts_literal(period.date_from) if timestamp else F.lit(period.date_from)
        cond = cond & (c >= lo)
    if period.date_to is not None:
        hi_day = period.date_to + dt.timedelta(days=1)
        hi = _ts_literal(hi_day) if timestamp else F.lit(hi_day)
        cond = cond & (c < hi)
    return cond


def month_spine(spark: SparkSession, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """One row per month (first day), both ends included."""
    if first_month > last_month:
        raise ValueError("first_month is after last_month")
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
        ).alias("month")
    )


def spine_between(bounds: DataFrame, lo: str, hi: str) -> DataFrame:
    """Month spine between two date columns of a one-row DataFrame, computed on Spark.

    Used when the range comes from the data (for example the whole history); nothing
    passes through the driver. An empty range (NULL bounds) gives no rows.
    """
    return bounds.where(F.col(lo).isNotNull() & F.col(hi).isNotNull()).select(
        F.explode(
            F.sequence(F.trunc(F.col(lo), "month"), F.trunc(F.col(hi), "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month")
    )
