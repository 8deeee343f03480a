"""Revenue against earlier periods.

Comparisons step back by calendar months rather than by rows, so a month without trades is never
replaced by an older one. Windows run after aggregation: a partition holds one row per day or month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, year

from settlebook.functions.dates import month_label
from settlebook.functions.numbers import relative_change


def monthly_growth(monthly: DataFrame, by: Sequence[str]) -> DataFrame:
    """Revenue with its year to date, the month before and the year before, and the changes on those two.

    ``monthly`` has one KPI row per group and ``month`` number. Comparisons that are not selected cost nothing.
    """

    def months_earlier(count: int) -> Column:
        return F.max("revenue_usd").over(
            Window.partitionBy(*by).orderBy("month").rangeBetween(-count, -count)
        )

    months = monthly.withColumnRenamed("total_revenue_usd", "revenue_usd")
    this_year = Window.partitionBy(*by, floor(col("month") / 12)).orderBy("month")
    compared = months.select(
        *by,
        month_label("month").alias("year_month"),
        "revenue_usd",
        months_earlier(1).alias("previous_revenue_usd"),
        months_earlier(12).alias("prior_year_revenue_usd"),
        F.sum("revenue_usd").over(this_year).alias("revenue_ytd_usd"),
    )
    return compared.withColumns(
        {
            "mom_change": relative_change("revenue_usd", "previous_revenue_usd"),
            "yoy_change": relative_change("revenue_usd", "prior_year_revenue_usd"),
        }
    )


def daily_year_to_date(daily: DataFrame, by: Sequence[str]) -> DataFrame:
    """Revenue and its running sum since 1 January, from one KPI row per group and ``trade_date``."""
    days = daily.select(
        *by, "trade_date", col("total_revenue_usd").alias("revenue_usd")
    )
    this_year = Window.partitionBy(*by, year("trade_date")).orderBy("trade_date")
    return days.withColumn("revenue_ytd_usd", F.sum("revenue_usd").over(this_year))
