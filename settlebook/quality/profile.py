"""Summary statistics for checking that a book resembles real trading data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from settlebook.functions.numbers import ratio
from settlebook.functions.outcomes import is_failed, is_sla_met
from settlebook.operators.reshape import (
    aggregate_grouping_sets,
    explode_variants,
    overall,
)
from settlebook.sources.scratch import checkpoint


def build_sanity_profile(trades: DataFrame) -> DataFrame:
    """Profile the trades in a single pass, returning ``metric``, ``label`` and ``value`` columns.

    Failed trades should take longer than settled ones and large trades longer than small ones; the
    failure rate, SLA rate and regional shares should be near their usual values.
    """
    aggs = {
        "trades": count("failed"),
        "mean_minutes": ratio(F.sum("processing_time"), count("processing_time")),
        "failure_rate": ratio(count_if("failed"), count("failed")),
        "sla_rate": ratio(count_if(is_sla_met()), count("failed")),
        "correlation": correlation("trade_value", "processing_time"),
    }
    grouping_sets = {"status": ["status"], "region": ["region"], "all": []}
    stats = checkpoint(
        aggregate_grouping_sets(
            trades.withColumn("failed", is_failed()), "level", grouping_sets, aggs
        )
    )
    stats = stats.withColumn(
        "share", ratio("trades", overall(stats.where("level = 'all'"), F.sum("trades")))
    )

    metrics = {
        "mean_processing_time": {
            "reported_for": lit("status"),
            "value": "mean_minutes",
        },
        "region_share": {"reported_for": lit("region"), "value": "share"},
        "failure_rate": {"reported_for": lit("all"), "value": "failure_rate"},
        "sla_rate": {"reported_for": lit("all"), "value": "sla_rate"},
        "value_time_correlation": {"reported_for": lit("all"), "value": "correlation"},
    }
    unpivoted = stats.select(
        "level", "status", "region", explode_variants("metric", metrics)
    ).where("reported_for = level")
    return unpivoted.select(
        "metric", coalesce("status", "region", "level").alias("label"), "value"
    )


def correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation over rows where both columns are non-null, or null if either is constant.

    On a constant column, Spark's ``corr`` raises in ANSI mode, or returns noise if the computed
    variance is not exactly zero, so constant columns are detected by comparing min and max instead.
    """
    x = when(col(y_col).isNotNull(), col(x_col))
    y = when(col(x_col).isNotNull(), col(y_col))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
