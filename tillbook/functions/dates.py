"""Strict date string parsing and calendar arithmetic on timezone-naive timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_format,
    date_from_unix_date,
    lit,
    month,
    regexp_replace,
    trunc,
    when,
    year,
)

SECONDS_PER_DAY = 86_400


class TimestampFormat(NamedTuple):
    """A timestamp format: a full-match regex and an optional replacement that puts its fields in ISO order."""

    name: str
    pattern: str
    iso_order: str | None = None

    def parse(self, text: Column) -> Column:
        """Parse ``text`` with this format, returning null for non-matching strings and invalid dates."""
        anchored_pattern = rf"\A{self.pattern}\z"
        iso_text = (
            regexp_replace(text, anchored_pattern, self.iso_order)
            if self.iso_order
            else text
        )
        return when(text.rlike(anchored_pattern), iso_text.try_cast("timestamp_ntz"))


class DayRange(NamedTuple):
    """An inclusive date range from ``first`` to ``last``, in days since 1970-01-01."""

    first: int
    last: int

    @property
    def first_day(self) -> Column:
        """The start date as a literal column."""
        return date_from_unix_date(lit(self.first))

    @property
    def last_day(self) -> Column:
        """The end date as a literal column."""
        return date_from_unix_date(lit(self.last))


_YEAR = r"(?!0000)\d{4}"

# Supported formats for order timestamps and report request dates.
YEAR_FIRST = TimestampFormat(
    "yyyy-M-d H:m:s", rf"{_YEAR}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?"
)
DAY_FIRST = TimestampFormat("d-M-yyyy", rf"(\d\d?)-(\d\d?)-({_YEAR})", "$3-$2-$1")
DATE_ONLY = TimestampFormat("yyyy-M-d", rf"{_YEAR}-\d\d?-\d\d?")
ORDER_TIMESTAMP_FORMATS = (YEAR_FIRST, DAY_FIRST)

# Supported reporting granularities.
GRAINS = ("daily", "weekly", "monthly")


def parse_time(
    text: Column, layouts: Sequence[TimestampFormat] = ORDER_TIMESTAMP_FORMATS
) -> Column:
    """Parse the untrimmed text with the first matching format, returning null if none matches."""
    return coalesce(*(fmt.parse(text) for fmt in layouts))


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a ``datetime``, or a ``date`` at midnight, to an NTZ literal. ``lit`` would apply the local time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def in_day_ranges(timestamp: Column, day_ranges: Sequence[DayRange]) -> Column:
    """Check whether an NTZ timestamp falls in any of the ranges. Supports Parquet predicate pushdown."""
    predicate = lit(False)
    for day_range in day_ranges:
        start, end = (
            day.cast("timestamp_ntz")
            for day in (day_range.first_day, date_add(day_range.last_day, 1))
        )
        predicate |= (timestamp >= start) & (timestamp < end)
    return predicate


def truncate_to_day(timestamp: Column | str) -> Column:
    """Truncate a timestamp to its date."""
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(truncate_to_day(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return date_format(truncate_to_month(timestamp), "yyyy-MM")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months between two dates: 31 January to 1 February is 1."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference between two NTZ timestamps in whole seconds."""
    return (end - start).cast("long")


def days_between(start: Column, end: Column) -> Column:
    """Return the difference between two NTZ timestamps in fractional days."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def period_start(grain: Column, day: Column) -> Column:
    """Truncate ``day`` to the start of its day, week (Monday) or month; null for any other grain."""
    return (
        when(grain == "daily", day)
        .when(grain == "weekly", trunc(day, "week"))
        .when(grain == "monthly", trunc(day, "month"))
    )
