"""The calendar dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_format,
    date_sub,
    explode,
    quarter,
    sequence,
    trunc,
    year,
)

from settlebook.functions.dates import is_weekend

# The bank's fixed holidays (MM-dd), the same in every year and region.
FIXED_HOLIDAYS = (
    "01-01",
    "01-15",
    "02-19",
    "05-27",
    "06-19",
    "07-04",
    "09-02",
    "11-11",
    "11-27",
    "12-25",
    "12-26",
)

# Extra days after the last trading day, so that settlement dates still fall within the calendar.
SETTLEMENT_BUFFER_DAYS = 10


def build_calendar(
    date_range: DataFrame,
    holidays: Sequence[str] = FIXED_HOLIDAYS,
    buffer_days: int = SETTLEMENT_BUFFER_DAYS,
) -> DataFrame:
    """Generate one row per day from the ``start`` of ``date_range`` through ``buffer_days`` after its ``end``.

    Fiscal periods match calendar periods. Holidays that fall on a weekend are not moved, and every
    weekday up to ``end`` is a trading day, including holidays.
    """
    dates = date_range.select(
        "end",
        explode(sequence("start", date_add("end", buffer_days))).alias("cal_date"),
    )
    return dates.select(
        "cal_date",
        date_format("cal_date", "EEEE").alias("day_of_week"),
        is_weekend("cal_date").alias("is_weekend"),
        quarter("cal_date").cast("smallint").alias("fiscal_quarter"),
        year("cal_date").cast("smallint").alias("fiscal_year"),
        date_format("cal_date", "MM-dd").isin(list(holidays)).alias("is_holiday"),
        (~is_weekend("cal_date") & (col("cal_date") <= col("end"))).alias(
            "is_trading_day"
        ),
    )


def next_calendar_span(calendar: DataFrame, years: int) -> DataFrame:
    """Return ``start`` and ``end`` dates covering ``years`` full years, beginning with the calendar's last year."""
    start = trunc(F.max("cal_date"), "year")
    return calendar.agg(
        start.alias("start"), date_sub(add_months(start, 12 * years), 1).alias("end")
    )


def days_near_holidays(calendar: DataFrame, window_days: int) -> DataFrame:
    """Return distinct dates within ``window_days`` of a holiday, so an equi-join can replace a range join."""
    nearby_dates = sequence(
        date_sub("cal_date", window_days), date_add("cal_date", window_days)
    )
    return (
        calendar.where("is_holiday")
        .select(explode(nearby_dates).alias("cal_date"))
        .distinct()
    )
