"""Refresh the data for all dashboard pages using one set of slicers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from settlebook.book import Book
from settlebook.concurrency import map_concurrently
from settlebook.dashboards.measures import Slicers, evaluate_measures
from settlebook.dashboards.model import build_imported_views
from settlebook.dashboards.selection import Selection
from settlebook.forecasting import outlook, series
from settlebook.functions.dates import is_within, period_start
from settlebook.kpi.tables import DAILY_GRAIN, SUBTOTAL_GRAIN, book_figures, roll_up
from settlebook.operators.reshape import explode_variants
from settlebook.sources import files
from settlebook.sources.scratch import checkpoint, temporary_stages
from settlebook.sources.tables import replace_table

FIGURES_FOLDER = "kpi"

_CALENDAR_GRAINS = ("year", "quarter", "month", "day")
_SUMS = {
    "transaction_count": "transaction_count",
    "revenue_usd": "total_revenue_usd",
    "operational_cost_usd": "total_operational_cost_usd",
    "profit_usd": "profit_usd",
}
_WEIGHTED = {
    **{
        name: name
        for name in (
            "failure_rate",
            "sla_adherence",
            "avg_processing_time",
            "settlement_success",
        )
    },
    "failed_trades": "implied_failed_trades",
}


@temporary_stages()
def refresh_pages(
    spark: SparkSession,
    source: str,
    destination: str,
    slicers: Slicers,
    kpi_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Overwrite ``page_figures``, ``page_forecasts`` and three views under ``destination``, and return them.

    The first two are built from the precomputed KPIs in ``kpi_dir``. If it is not set, this job caches KPIs in the
    destination and recomputes them only when the source files change. Only the views read trades directly.
    """
    kpi_dir = kpi_dir or _ensure_current_kpis(
        Book(spark, source), files.join(destination, FIGURES_FOLDER)
    )
    selection = Selection(Book(spark, source, kpi_dir), slicers)
    subtotals_df = selection.subtotals(SUBTOTAL_GRAIN)
    pages = {
        "page_figures": page_figures(subtotals_df),
        "page_forecasts": _build_forecasts(subtotals_df, slicers),
        **build_imported_views(selection.trades(), selection.book),
    }
    return dict(
        zip(
            pages,
            map_concurrently(
                spark, lambda name: replace_table(pages[name], destination, name), pages
            ),
        )
    )


def page_figures(subtotals_df: DataFrame) -> DataFrame:
    """Aggregate subtotals into the metrics for KPI cards, breakdowns and trends.

    Each period has an overall row and one row per region. Each asset class has a single total row.
    """
    grains = {"total": {"period_start": lit(None).cast("date")}}
    grains |= {
        grain: {"period_start": period_start("trade_date", grain)}
        for grain in _CALENDAR_GRAINS
    }
    periods_df = roll_up(subtotals_df, DAILY_GRAIN).select(
        "*", explode_variants("grain", grains)
    )
    periods_df = periods_df.withColumn("region", explode(array("region", lit(None))))

    null_class = lit(None).cast("string").alias("asset_class")
    trends_df = evaluate_measures(
        periods_df,
        ["grain", "period_start", "region", null_class],
        **_SUMS,
        **_WEIGHTED,
    )
    asset_class_df = roll_up(subtotals_df, ["asset_class"], list(_SUMS.values())).toDF(
        "asset_class", *_SUMS
    )
    return trends_df.unionByName(
        asset_class_df.withColumn("grain", lit("total")), allowMissingColumns=True
    )


def _build_forecasts(subtotals_df: DataFrame, slicers: Slicers) -> DataFrame:
    """Forecast monthly KPIs, excluding months truncated by the date filter because they would look like a decline."""
    last_month_end = slicers.end and (slicers.end + timedelta(1)).replace(
        day=1
    ) - timedelta(1)
    full_months_df = subtotals_df.where(
        is_within(period_start("trade_date", "month"), slicers.start, last_month_end)
    )
    daily_df = checkpoint(roll_up(full_months_df, DAILY_GRAIN, series.DAILY_INPUTS))
    return outlook.forecast_monthly_kpis(series.monthly_history(daily_df))


def _ensure_current_kpis(book: Book, kpi_dir: str) -> str:
    marker_path = files.join(kpi_dir, "_SOURCE")
    version = book.version("trades", "trade_calendar", "fx_rates")
    if files.read_text_file(book.spark, marker_path) != version:
        kpis = book_figures(book)
        files.write_bytes(book.spark, marker_path, b"being replaced")
        kpis.store(kpi_dir)
        files.write_bytes(book.spark, marker_path, version.encode())
    return kpi_dir
