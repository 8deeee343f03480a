"""Dashboard queries for the book in ``data_dir``.

USD metrics follow the same rules as the KPI tables, except that trades with no exchange rate are excluded
instead of failing the report. Counterparty and employee metrics follow the view definitions.
Every dataset can be filtered with ``slicers``: a date range, regions and a calendar predicate.

When ``kpi_dir`` is set, queries read its precomputed subtotals instead of scanning trades. This is the
recommended way to serve dashboards for a large book: refresh once, then query the aggregate tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from settlebook.book import Book
from settlebook.dashboards import model, pages, periods
from settlebook.dashboards.measures import (
    NO_FILTERS,
    Slicers,
    cross_filter,
    evaluate_measures,
)
from settlebook.dashboards.page_refresh import refresh_pages
from settlebook.dashboards.selection import Selection
from settlebook.functions.dates import period_start, year_month
from settlebook.kpi.cleaning import clean_book
from settlebook.kpi.tables import (
    DAILY_GRAIN,
    USD_TOTALS,
    build_monthly_table,
    get_kpi_source_columns,
    subtotals,
)
from settlebook.operators.joins import with_calendar
from settlebook.operators.ranking import get_top_n
from settlebook.sources.scratch import (
    checkpoint,
    create_scratch_folder,
    temporary_stages,
)
from settlebook.views.definitions import failure_reason_totals


def kpi_measures(
    spark: SparkSession,
    data_dir: str,
    kpi_dir: str | None = None,
    slicers: Slicers = NO_FILTERS,
) -> DataFrame:
    """Return the eleven core measures by fiscal quarter and region, with volume-weighted rates."""
    selection = _build_selection(spark, data_dir, slicers, kpi_dir)
    daily_df = with_calendar(
        selection.kpis(DAILY_GRAIN),
        selection.book.calendar,
        "fiscal_year",
        "fiscal_quarter",
    )
    return evaluate_measures(
        daily_df,
        ["fiscal_year", "fiscal_quarter", "region"],
        "transaction_count",
        *USD_TOTALS,
        "profit_margin",
        "settlement_success",
        "sla_adherence",
        "avg_processing_time",
        "avg_settlement_delay_days",
        "implied_failed_trades",
    )


def executive_scorecard(
    spark: SparkSession,
    data_dir: str,
    kpi_dir: str | None = None,
    slicers: Slicers = NO_FILTERS,
) -> DataFrame:
    """Return the executive page's headline KPIs as a single row."""
    total_kpis = ["transaction_count", "total_revenue_usd", "profit_usd"]
    rate_kpis = ["avg_processing_time", "failure_rate_pct", "sla_adherence_pct"]
    return evaluate_measures(
        _build_selection(spark, data_dir, slicers, kpi_dir).kpis(
            DAILY_GRAIN, total_kpis + rate_kpis
        ),
        by=[],
        total_transactions="transaction_count",
        total_revenue_usd="total_revenue_usd",
        profit_usd="profit_usd",
        failed_trades="implied_failed_trades",
        failure_rate="failure_rate",
        settlement_success="settlement_success",
        sla_adherence="sla_adherence",
        avg_processing_time="avg_processing_time",
    )


def sliced_scorecard(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2021, 7, 1),
    end: date | None = date(2022, 6, 30),
    regions: Sequence[str] | None = ("APAC", "NA"),
    calendar_filter: str | None = "NOT is_holiday",
    kpi_dir: str | None = None,
) -> DataFrame:
    """Return filtered volume, revenue and success rate by region and weekday. Filters do not affect the medians."""
    selection = _build_selection(
        spark, data_dir, Slicers(start, end, regions, calendar_filter), kpi_dir
    )
    daily_df = selection.kpis(
        DAILY_GRAIN, ["transaction_count", "total_revenue_usd", "failure_rate_pct"]
    )
    return evaluate_measures(
        with_calendar(daily_df, selection.book.calendar, "day_of_week"),
        ["region", "day_of_week"],
        total_transactions="transaction_count",
        total_revenue_usd="total_revenue_usd",
        settlement_success="settlement_success",
    )


def risk_rating_trend(
    spark: SparkSession,
    data_dir: str,
    ratings: Sequence[str] = ("High",),
    slicers: Slicers = NO_FILTERS,
) -> DataFrame:
    """Return monthly KPIs for trades whose counterparty has one of the given risk ratings."""
    book = Book(spark, data_dir)
    with temporary_stages():
        cleaned_df = clean_book(
            book,
            [*DAILY_GRAIN, "counterparty_id", *get_kpi_source_columns()],
            require_rates=False,
        )
        cleaned_df = slicers.apply(cleaned_df, book.calendar)
        df = cross_filter(
            cleaned_df,
            book.counterparties,
            "counterparty_id",
            col("risk_rating").isin(list(ratings)),
        )
        return build_monthly_table(checkpoint(subtotals(df, ["trade_date"])))


def revenue_mom(
    spark: SparkSession,
    data_dir: str,
    kpi_dir: str | None = None,
    slicers: Slicers = NO_FILTERS,
) -> DataFrame:
    """Return monthly revenue and month-over-month change by region."""
    growth_df = _revenue_growth(
        _build_selection(spark, data_dir, slicers, kpi_dir), "region"
    )
    return growth_df.select(
        "region", "year_month", "revenue_usd", "previous_revenue_usd", "mom_change"
    )


def revenue_ytd(
    spark: SparkSession,
    data_dir: str,
    kpi_dir: str | None = None,
    slicers: Slicers = NO_FILTERS,
) -> DataFrame:
    """Return daily and year-to-date revenue by region."""
    daily_df = _build_selection(spark, data_dir, slicers, kpi_dir).kpis(
        DAILY_GRAIN, ["total_revenue_usd"]
    )
    return periods.daily_year_to_date(daily_df, ["region"])


def revenue_prior_year(
    spark: SparkSession,
    data_dir: str,
    kpi_dir: str | None = None,
    slicers: Slicers = NO_FILTERS,
) -> DataFrame:
    """Return monthly revenue and year-over-year change by region and asset class."""
    df = _revenue_growth(
        _build_selection(spark, data_dir, slicers, kpi_dir), "region", "asset_class"
    )
    return df.select(
        "region",
        "asset_class",
        "year_month",
        "revenue_usd",
        "prior_year_revenue_usd",
        "yoy_change",
    )


def counterparty_revenue_growth(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return monthly, year-to-date and prior-year revenue by counterparty, with month-over-month change."""
    growth_df = _revenue_growth(
        _build_selection(spark, data_dir, slicers), "counterparty_id"
    )
    return growth_df.where("counterparty_id IS NOT NULL").select(
        "counterparty_id",
        "year_month",
        "revenue_usd",
        "revenue_ytd_usd",
        "prior_year_revenue_usd",
        "mom_change",
    )


def revenue_drilldown(
    spark: SparkSession,
    data_dir: str,
    kpi_dir: str | None = None,
    slicers: Slicers = NO_FILTERS,
) -> DataFrame:
    """Return revenue and profit at each level of the date hierarchy: total, year, quarter, month and day."""
    df = _build_selection(spark, data_dir, slicers, kpi_dir).kpis(
        DAILY_GRAIN, ["total_revenue_usd", "profit_usd"]
    )
    return pages.revenue_by_date_level(df)


def region_mix(
    spark: SparkSession,
    data_dir: str,
    kpi_dir: str | None = None,
    slicers: Slicers = NO_FILTERS,
) -> DataFrame:
    """Return each region's trade count, revenue and profit, with its share of each total."""
    kpis = ["transaction_count", "total_revenue_usd", "profit_usd"]
    return pages.regional_shares(
        _build_selection(spark, data_dir, slicers, kpi_dir).kpis(["region"], kpis)
    )


def revenue_by_asset_class(
    spark: SparkSession,
    data_dir: str,
    kpi_dir: str | None = None,
    slicers: Slicers = NO_FILTERS,
) -> DataFrame:
    """Return trade count and USD revenue by asset class."""
    kpis = ["transaction_count", "total_revenue_usd"]
    asset_class_df = _build_selection(spark, data_dir, slicers, kpi_dir).kpis(
        ["asset_class"], kpis
    )
    return asset_class_df.withColumnRenamed("total_revenue_usd", "revenue_usd")


def cost_trend(
    spark: SparkSession,
    data_dir: str,
    kpi_dir: str | None = None,
    slicers: Slicers = NO_FILTERS,
) -> DataFrame:
    """Return daily trade count and USD operational cost across all regions."""
    kpis = ["transaction_count", "total_operational_cost_usd"]
    df = _build_selection(spark, data_dir, slicers, kpi_dir).kpis(DAILY_GRAIN, kpis)
    return evaluate_measures(
        df,
        ["trade_date"],
        "transaction_count",
        operational_cost_usd="total_operational_cost_usd",
    )


def settlement_trend(
    spark: SparkSession,
    data_dir: str,
    grain: str = "week",
    kpi_dir: str | None = None,
    slicers: Slicers = NO_FILTERS,
) -> DataFrame:
    """Return volume and weighted settlement success rate by ``day``, ``week``, ``month``, ``quarter`` or ``year``."""
    period = period_start("trade_date", grain).alias(f"{grain}_start")
    daily_df = _build_selection(spark, data_dir, slicers, kpi_dir).daily_failure_rates()
    return evaluate_measures(
        daily_df, [period], "transaction_count", "settlement_success"
    )


def regional_trend(
    spark: SparkSession,
    data_dir: str,
    kpi_dir: str | None = None,
    grain: str = "month",
    slicers: Slicers = NO_FILTERS,
) -> DataFrame:
    """Return regional volume and weighted failure rate by ``day``, ``week``, ``month``, ``quarter`` or ``year``."""
    period = period_start("trade_date", grain).alias(f"{grain}_start")
    if grain == "month":
        period = year_month("trade_date").alias("year_month")
    daily_df = _build_selection(spark, data_dir, slicers, kpi_dir).daily_failure_rates()
    return evaluate_measures(
        daily_df, ["region", period], "transaction_count", "failure_rate"
    )


def regional_scorecard(
    spark: SparkSession,
    data_dir: str,
    kpi_dir: str | None = None,
    slicers: Slicers = NO_FILTERS,
) -> DataFrame:
    """Return trade count, revenue, cost, profit, failures and SLA adherence for the regional page."""
    aliases = {
        "transaction_count": "total_trades",
        "total_revenue_usd": "revenue_usd",
        "total_operational_cost_usd": "operational_cost_usd",
    }
    kpis = [
        *aliases,
        "profit_usd",
        "failed_trades",
        "failure_rate_pct",
        "sla_adherence_pct",
    ]
    return (
        _build_selection(spark, data_dir, slicers, kpi_dir)
        .kpis(["region"], kpis)
        .withColumnsRenamed(aliases)
    )


def counterparty_contribution(
    spark: SparkSession,
    data_dir: str,
    ratings: Sequence[str] = ("High", "Medium"),
    slicers: Slicers = NO_FILTERS,
) -> DataFrame:
    """Return the share of total counterparty revenue for each counterparty with a selected risk rating."""
    return pages.revenue_contribution(
        _build_selection(spark, data_dir, slicers).counterparty_totals(), ratings
    )


def counterparty_risk_matrix(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return revenue and failure rate by counterparty, flagging those above the median on both."""
    return pages.risk_matrix(
        _build_selection(spark, data_dir, slicers).counterparty_totals()
    )


def top_counterparties(
    spark: SparkSession, data_dir: str, count: int = 15, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return the top counterparties by booked revenue, breaking ties by lowest ID."""
    totals_df = (
        _build_selection(spark, data_dir, slicers)
        .counterparty_totals()
        .select(
            "counterparty_id",
            "name",
            "region",
            "risk_rating",
            "total_trades",
            "total_revenue",
        )
    )
    return get_top_n(
        totals_df, count, [desc_nulls_last("total_revenue"), "counterparty_id"]
    )


def employee_sla(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return mean employee SLA adherence by region and department."""
    productivity_df = _build_selection(spark, data_dir, slicers).employee_productivity()
    return pages.mean_employee_sla(productivity_df, ["region", "department"])


def department_drilldown(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return the number of trades handled overall, by department and by employee."""
    return pages.trades_by_department_level(
        _build_selection(spark, data_dir, slicers).employee_productivity()
    )


def failure_reason_share(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return each failure reason's share of failed trades across all regions."""
    return pages.reason_shares(
        failure_reason_totals(
            _build_selection(spark, data_dir, slicers).failed_trades()
        )
    )


def dashboard_pages_refresh(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    start: date | None = date(2020, 2, 15),
    end: date | None = date(2022, 11, 15),
    regions: Sequence[str] | None = ("APAC", "EMEA", "NA"),
    kpi_dir: str | None = None,
) -> DataFrame:
    """Overwrite the data for all five pages using the given filters and return the KPI cards, breakdowns and trends."""
    destination = destination or create_scratch_folder(spark, "dashboard-pages")
    return refresh_pages(
        spark, data_dir, destination, Slicers(start, end, regions), kpi_dir
    )["page_figures"]


def _build_selection(
    spark: SparkSession, data_dir: str, slicers: Slicers, kpi_dir: str | None = None
) -> Selection:
    return Selection(Book(spark, data_dir, kpi_dir), slicers)


def _revenue_growth(selection: Selection, *by: str) -> DataFrame:
    return periods.monthly_growth(
        selection.kpis([*by, "month"], ["total_revenue_usd"]), by
    )
