"""Closed-form date arithmetic that needs no lookup table or iteration over days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_format,
    floor,
    format_string,
    lit,
    month,
    trunc,
    weekday,
    when,
    year,
)

from settlebook.functions.columns import as_column

GRAINS = ("day", "week", "month", "quarter", "year")

_SATURDAY = 5


def year_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def month_label(month_index: Column | str) -> Column:
    """Format a :func:`month_number` as ``yyyy-MM``."""
    month_index = as_column(month_index)
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)


def period_start(date_col: Column | str, grain: str) -> Column:
    """Truncate a date to the first day of its period. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"Unknown grain {grain!r}; choose one of {', '.join(GRAINS)}.")
    return as_column(date_col) if grain == "day" else trunc(date_col, grain)


def is_within(date_col: Column | str, start: date | None, end: date | None) -> Column:
    """Check whether a date is in an inclusive range. ``None`` leaves that side unbounded."""
    on_or_after_start = lit(True) if start is None else as_column(date_col) >= start
    return (
        on_or_after_start
        if end is None
        else on_or_after_start & (as_column(date_col) <= end)
    )


def is_weekend(date_col: Column | str) -> Column:
    return weekday(date_col) >= _SATURDAY


def roll_to_weekday(date_col: Column | str) -> Column:
    """Roll a Saturday or Sunday forward to Monday, leaving weekdays unchanged."""
    return date_add(
        date_col, when(is_weekend(date_col), 7 - weekday(date_col)).otherwise(0)
    )


def add_business_days(date_col: Column | str, days: int) -> Column:
    """Roll a weekend date forward to Monday, then add weekdays. Holidays are not skipped."""
    start = roll_to_weekday(date_col)
    weekends_crossed = floor((weekday(start) + days) / 5).cast("int")
    return date_add(start, days + 2 * weekends_crossed)


def last_complete_month(latest_date: Column | str) -> Column:
    """Return the :func:`month_number` of the latest month with no weekdays remaining after ``latest_date``."""
    return month_number(roll_to_weekday(date_add(latest_date, 1))) - 1
