"""Single-pass approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
    zeroifnull,
)

from settlebook.functions.dates import year_month
from settlebook.operators.reshape import aggregate_grouping_sets, explode_variants
from settlebook.schemas import NUMBERS

PROCESSING_QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}

# 2^14 registers give a standard error of about 0.8%.
_HLL_PRECISION = 14


def approximate_medians(
    trades: DataFrame, columns: Sequence[str] = NUMBERS, accuracy: int = 5000
) -> DataFrame:
    """Return each column's exact non-null and null counts, and its median within ``1 / accuracy`` relative rank error.

    The sketch stores doubles, so an estimate has at most 15 significant digits.
    """
    aggregated = trades.agg(
        count("*").alias("trades"),
        *[count(name).alias(f"{name}_count") for name in columns],
        *[percentile_approx(name, 0.5, accuracy).alias(name) for name in columns],
    )
    column_stats = {
        name: {
            "present_values": col(f"{name}_count"),
            "missing_values": col("trades") - col(f"{name}_count"),
            "approx_median": col(name).cast("decimal(19,3)"),
        }
        for name in columns
    }
    return aggregated.select(explode_variants("column_name", column_stats))


def active_counterparties(trades: DataFrame) -> DataFrame:
    """Estimate distinct counterparties per region and month, per region, per month and overall.

    HyperLogLog sketches are built once at the finest grain, then merged for the coarser grains.
    """
    sketches = trades.groupBy(
        "region", trunc("trade_date", "month").alias("month")
    ).agg(
        count("*").alias("trades"),
        hll_sketch_agg("counterparty_id", _HLL_PRECISION).alias("sketch"),
    )
    grouping_sets = {
        "region_month": ["region", "year_month"],
        "region": ["region"],
        "month": ["year_month"],
        "total": [],
    }
    aggregations = {
        "transaction_count": zeroifnull(F.sum("trades")),
        "approx_counterparties": hll_sketch_estimate(
            hll_union_agg("sketch", allowDifferentLgConfigK=True)
        ),
    }
    return aggregate_grouping_sets(
        sketches.withColumn("year_month", year_month("month")),
        "grain",
        grouping_sets,
        aggregations,
    )


def processing_percentiles(
    trades: DataFrame,
    by: Sequence[str] = ("region", "asset_class"),
    quantiles: Mapping[str, float] = PROCESSING_QUANTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate processing time quantiles per group, within ``1 / accuracy`` relative rank error."""
    aggregated = (
        trades.where(col("processing_time").isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("timed_trades"),
            percentile_approx(
                "processing_time", list(quantiles.values()), accuracy
            ).alias("minutes"),
        )
    )
    return aggregated.select(
        *by,
        "timed_trades",
        *[col("minutes")[i].alias(name) for i, name in enumerate(quantiles)],
    )
