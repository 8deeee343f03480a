"""Gap-filled monthly time series. Months are indexed by ``functions.dates.month_number``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lead,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from settlebook.functions.dates import last_complete_month, month_number
from settlebook.functions.numbers import MONEY_TOTAL, ratio
from settlebook.operators.reshape import explode_variants, overall
from settlebook.sources.scratch import stage

ALL_REGIONS = "(all)"
MEASURES = ("transactions", "revenue_usd", "failure_rate")
DAILY_INPUTS = ("transaction_count", "total_revenue_usd", "failed_trades")


def monthly_history(daily_df: DataFrame) -> DataFrame:
    """Aggregate volume, revenue and failure rate by complete ``month``, per region and overall.

    ``daily_df`` holds the :data:`DAILY_INPUTS` per trade date and region, and is scanned more than once.
    Each series runs from its first month to the latest month across all series. Months without trades
    are flagged ``is_filled``, with zero volume and revenue and a forward-filled failure rate.
    """
    with_month_df = daily_df.withColumn("month", month_number("trade_date"))
    complete_df = with_month_df.where(
        col("month") <= overall(with_month_df, last_complete_month(F.max("trade_date")))
    )
    monthly_df = complete_df.groupingSets(
        [["month", "region"], ["month"]], "month", "region"
    ).agg(*[F.sum(name).alias(name) for name in DAILY_INPUTS])

    next_active_month = lead("month").over(
        Window.partitionBy("region").orderBy("month")
    )
    ranges_df = monthly_df.withColumn(
        "until", coalesce(next_active_month - 1, overall(complete_df, F.max("month")))
    )
    filled_df = ranges_df.select(
        "*",
        posexplode(sequence("month", "until")).alias(
            "months_since_trades", "filled_month"
        ),
    )
    is_filled = col("months_since_trades") > 0
    return filled_df.select(
        coalesce("region", lit(ALL_REGIONS)).alias("series"),
        col("filled_month").alias("month"),
        when(is_filled, 0).otherwise(col("transaction_count")).alias("transactions"),
        when(is_filled, 0)
        .otherwise(col("total_revenue_usd"))
        .cast(MONEY_TOTAL)
        .alias("revenue_usd"),
        ratio("failed_trades", "transaction_count").alias("failure_rate"),
        is_filled.alias("is_filled"),
    )


def build_measure_series(
    history_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return one row per ``series`` and ``measure``, with its ``values`` in month order and its ``last_month``."""
    unpivoted_df = history_df.select(
        "series",
        "month",
        explode_variants(
            "measure", {name: {"value": col(name).cast("double")} for name in measures}
        ),
    )
    return unpivoted_df.groupBy("series", "measure").agg(
        sort_array(collect_list(struct("month", "value")))["value"].alias("values"),
        F.max("month").alias("last_month"),
    )


def build_trade_count_series(trades_df: DataFrame, key_col: str) -> DataFrame:
    """Return one row per non-null key, with monthly trade counts as ``values`` from its first month to ``last_month``.

    ``last_month`` is the book's last complete month. Trades are aggregated before ``collect_list``, so
    row size is bounded by the number of months, regardless of how many trades a key has.
    """
    monthly_df = stage(
        trades_df.groupBy(key_col, month_number("trade_date").alias("month")).agg(
            count("*").cast("double").alias("trades"),
            F.max("trade_date").alias("last_day"),
        )
    )
    last_month = overall(monthly_df, last_complete_month(F.max("last_day")))
    sparse_counts_df = (
        monthly_df.where(col(key_col).isNotNull() & (col("month") <= last_month))
        .groupBy(key_col)
        .agg(
            F.min("month").alias("first_month"),
            map_from_entries(collect_list(struct("month", "trades"))).alias("counts"),
        )
        .withColumn("last_month", last_month)
    )
    values = transform(
        sequence("first_month", "last_month"),
        lambda month: zeroifnull(col("counts")[month]),
    )
    return sparse_counts_df.select(key_col, values.alias("values"), "last_month")
