"""Publish the dashboard data model as persistent tables that do not depend on the session or source data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from settlebook.book import Book
from settlebook.concurrency import map_concurrently, run_concurrently
from settlebook.forecasting import outlook, series
from settlebook.functions.dates import year_month
from settlebook.functions.numbers import MONEY_TOTAL
from settlebook.kpi.tables import (
    KPI_TABLE_DDL,
    book_figures,
    get_aggregate_input_columns,
)
from settlebook.operators.dedupe import first_deliveries
from settlebook.operators.joins import in_calendar, with_in_calendar_flag
from settlebook.operators.reshape import overall, union_all
from settlebook.sources.database import Database
from settlebook.sources.scratch import checkpoint, stage, temporary_stages
from settlebook.sources.tables import replace_table
from settlebook.views import catalog, definitions

# Maps each dimension to its primary key, the referencing table and that table's foreign key.
RELATIONSHIPS = {
    "calendar": ("cal_date", "daily_kpi", "trade_date"),
    "counterparties": ("counterparty_id", "vw_top_counterparties", "counterparty_id"),
    "employees": ("employee_id", "vw_employee_productivity", "employee_id"),
}

_VIEW_INPUTS = (
    *("counterparty_id", "employee_id", "region", "status", "failure_reason"),
    *("trade_value", "revenue", "processing_time", "sla_met"),
)


@temporary_stages()
def publish_model(book: Book, destination: str | Database) -> dict[str, DataFrame]:
    """Overwrite three KPI tables, three views, three dimensions and the revenue forecast, and return them as stored.

    Each source table's files are listed once, and all outputs except the forecast are staged before any is
    overwritten. The outputs are therefore consistent even if new files arrive mid-run, and a ``MissingRateError``
    leaves the destination unchanged. The forecast is then built from the published ``daily_kpi``.
    """
    spark = book.spark
    dimensions = {
        "calendar": book.calendar.withColumn("year_month", year_month("cal_date")),
        "counterparties": book.counterparties,
        "employees": book.employees,
    }
    view_trades_df, kpi_trades_df = _stage_trades(book)
    kpi_tables = book_figures(book, staged=kpi_trades_df).tables()
    tables = {
        **kpi_tables,
        **build_imported_views(view_trades_df, book, is_staged=True),
        **dimensions,
    }
    staged_tables = dict(zip(tables, map_concurrently(spark, stage, tables.values())))

    def publish_table(name: str) -> DataFrame:
        if not isinstance(destination, Database):
            return replace_table(staged_tables[name], destination, name)
        destination.replace_table(name, staged_tables[name])
        return destination.read_table(
            spark, name, staged_tables[name].schema.toNullable().toDDL()
        )

    threads = 1 if isinstance(destination, Database) else len(staged_tables)
    published = dict(
        zip(
            staged_tables,
            map_concurrently(spark, publish_table, staged_tables, threads),
        )
    )
    history_df = series.monthly_history(
        published["daily_kpi"].withColumn("failed_trades", lit(None).cast("bigint"))
    )
    staged_tables["revenue_forecast"] = stage(outlook.revenue_with_forecast(history_df))
    return published | {"revenue_forecast": publish_table("revenue_forecast")}


def build_imported_views(
    trades_df: DataFrame, book: Book, *, is_staged: bool = False
) -> dict[str, DataFrame]:
    """Build the three dashboard views, staging the given trades if needed so that deduplication runs only once."""
    trades_df = (
        trades_df
        if is_staged or book.is_deduplicated
        else stage(trades_df.select(*_VIEW_INPUTS))
    )
    counterparty_totals_df, reason_totals_df = run_concurrently(
        book.spark,
        lambda: checkpoint(
            definitions.counterparty_totals(trades_df, book.counterparties)
        ),
        lambda: checkpoint(definitions.failure_reason_totals(trades_df)),
    )
    return {
        "vw_top_counterparties": definitions.with_revenue_rank(counterparty_totals_df),
        "vw_failed_trades_by_region": definitions.with_share_of_region(
            reason_totals_df
        ),
        "vw_employee_productivity": definitions.employee_productivity(
            trades_df, book.employees
        ),
    }


def contents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize each published table: row count, trade count, total revenue and number of referenced dimension rows."""

    def count_trades(name: str) -> Column:
        if name in catalog.VIEWS:
            return zeroifnull(F.sum(catalog.VIEWS[name].trade_count))
        return (
            zeroifnull(F.sum("transaction_count"))
            if name in KPI_TABLE_DDL
            else lit(None)
        )

    def sum_revenue(name: str) -> Column:
        revenue_columns = {"total_revenue_usd", "total_revenue"}.intersection(
            tables[name].columns
        )
        return F.sum(*revenue_columns) if revenue_columns else lit(None)

    def count_referenced_rows(name: str) -> Column:
        if name not in RELATIONSHIPS:
            return lit(None)
        pk, fact_table, fk = RELATIONSHIPS[name]
        return overall(
            tables[name].join(tables[fact_table].select(fk).toDF(pk), pk, "left_semi"),
            count("*"),
        )

    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_trades(name).cast("bigint").alias("trades_covered"),
            sum_revenue(name).cast(MONEY_TOTAL).alias("revenue_total"),
        ).withColumn("related_rows", count_referenced_rows(name).cast("bigint"))
        for name, df in tables.items()
    )


def _stage_trades(book: Book) -> tuple[DataFrame, DataFrame]:
    """Return the book's ``trades`` and ``kpi_trades``, sharing one deduplication pass and one staged copy.

    They differ only for trades whose first delivery is dated outside the calendar, so only those are staged twice.
    """
    if book.is_deduplicated:
        return book.trades, book.kpi_trades
    flagged_df = with_in_calendar_flag(
        book.deliveries, book.calendar.select("cal_date").distinct()
    )
    columns = dict.fromkeys([*get_aggregate_input_columns(), *_VIEW_INPUTS, "is_first"])
    deduplicated_df = stage(
        first_deliveries(flagged_df, per="in_calendar").select(*columns)
    )
    return deduplicated_df.where("is_first"), in_calendar(
        deduplicated_df, book.calendar
    )
