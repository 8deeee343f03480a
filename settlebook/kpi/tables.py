"""Compute KPIs at any grain and build the three stored tables: by day and region, by month and by region.

Trades are first pre-aggregated into *subtotals*: exact, additive sums and counts. Means and
percentages are derived from these in the final step, so one pass over the trades serves every
grain, and a monthly rate is never an average of daily rates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, zeroifnull
from pyspark.sql.types import StructType

from settlebook.book import Book
from settlebook.concurrency import map_concurrently, run_concurrently
from settlebook.functions.dates import month_number, year_month
from settlebook.functions.numbers import (
    MONEY_TOTAL,
    cents_to_dollars,
    mean_half_even,
    usd_cents,
    overflow_safe_sum,
)
from settlebook.kpi import cleaning
from settlebook.kpi.cleaning import derive_columns
from settlebook.operators.dedupe import first_deliveries
from settlebook.operators.joins import in_calendar
from settlebook.operators.medians import Median, exact_medians
from settlebook.schemas import AMOUNTS, TRADES
from settlebook.sources.scratch import checkpoint, stage, temporary_stages
from settlebook.sources.tables import read_table, replace_table


@dataclass(frozen=True)
class _Kpi:
    type: str
    sources: tuple[str, ...]
    aggregate: Callable[[], Column]


def _total(source: str) -> _Kpi:
    return _Kpi(MONEY_TOTAL, (source,), lambda: cents_to_dollars(F.sum(source)))


def _mean(source: str, scale: int, factor: int = 1) -> _Kpi:
    return _Kpi(
        "double",
        (source,),
        lambda: mean_half_even(F.sum(source) * factor, F.sum(count_of(source)), scale),
    )


_KPIS = {
    "transaction_count": _Kpi("bigint", (), lambda: F.sum("trades")),
    "total_trade_value_usd": _total("trade_value_cents"),
    "total_revenue_usd": _total("revenue_cents"),
    "total_operational_cost_usd": _total("operational_cost_cents"),
    "profit_usd": _Kpi(
        MONEY_TOTAL,
        ("revenue_cents", "operational_cost_cents"),
        lambda: cents_to_dollars(
            F.sum("revenue_cents") - F.sum("operational_cost_cents")
        ),
    ),
    "avg_processing_time": _mean("processing_time", 1),
    "avg_settlement_delay_days": _mean("settlement_delay_days", 2),
    "failure_rate_pct": _mean("is_failed", 2, factor=100),
    "sla_adherence_pct": _mean("is_sla_met", 2, factor=100),
    "failed_trades": _Kpi("bigint", ("is_failed",), lambda: F.sum("is_failed")),
}

USD_TOTALS = (
    "total_trade_value_usd",
    "total_revenue_usd",
    "total_operational_cost_usd",
    "profit_usd",
)
_MEANS = ("avg_processing_time", "avg_settlement_delay_days")
_RATES = ("failure_rate_pct", "sla_adherence_pct")
STORED_KPIS = ("transaction_count", *USD_TOTALS, *_MEANS, *_RATES)

DAILY_GRAIN = ("trade_date", "region")
SUBTOTAL_GRAIN = (*DAILY_GRAIN, "asset_class")


def _ddl(*names: str) -> str:
    return ", ".join(f"{name} {_KPIS[name].type}" for name in names)


KPI_TABLE_DDL = {
    "daily_kpi": f"trade_date date, region string, {_ddl(*STORED_KPIS)}",
    "monthly_kpi": f"year_month string, {_ddl(*STORED_KPIS)}",
    "region_kpi": (
        f"region string, {_ddl('transaction_count', *USD_TOTALS, *_MEANS)}, "
        f"active_counterparties bigint, {_ddl(*_RATES)}"
    ),
}

_SUBTOTALS = "kpi_subtotals"
_SUM_TYPES = {
    **{f"{amount}_cents": "decimal(38,0)" for amount in AMOUNTS},
    "processing_time": "decimal(24,2)",
    **dict.fromkeys(["settlement_delay_days", "is_failed", "is_sla_met"], "bigint"),
}
_SUBTOTALS_DDL = (
    "trade_date date, region string, asset_class string, trades bigint, "
    + ", ".join(
        f"{source} {data_type}, {source}_count bigint"
        for source, data_type in _SUM_TYPES.items()
    )
)


def get_kpi_source_columns(kpis: Sequence[str] = STORED_KPIS) -> list[str]:
    """Return the cleaned columns needed to compute the given KPIs."""
    return list(
        dict.fromkeys(source for name in kpis for source in _KPIS[name].sources)
    )


def count_of(source: str) -> str:
    """Return the name of the subtotal column holding the non-null count of ``source``."""
    return f"{source}_count"


def sum_of(source: str) -> Column:
    """Return the exact sum of a cleaned column."""
    return overflow_safe_sum(source) if source.endswith("_cents") else F.sum(source)


def subtotals(
    trades: DataFrame, by: Sequence[str], kpis: Sequence[str] = STORED_KPIS
) -> DataFrame:
    """Compute each group's ``trades`` count, and the sum and non-null count of each source column of ``kpis``."""
    source_columns = get_kpi_source_columns(kpis)
    return trades.groupBy(*by).agg(
        count("*").alias("trades"),
        *[sum_of(source).alias(source) for source in source_columns],
        *[count(source).alias(count_of(source)) for source in source_columns],
    )


def roll_up(
    totals: DataFrame, by: Sequence[Column | str], kpis: Sequence[str] = STORED_KPIS
) -> DataFrame:
    """Compute KPIs from :func:`subtotals` at the same or a finer grain. Means and rates are rounded half-even."""
    return totals.groupBy(*by).agg(
        *[_KPIS[name].aggregate().cast(_KPIS[name].type).alias(name) for name in kpis]
    )


def impute_subtotals(
    raw_subtotals: DataFrame, medians: Mapping[str, Median]
) -> DataFrame:
    """Apply median imputation to raw subtotals that have a single ``fx_rate`` per group.

    Within a group, all nulls in a column get the same value, so trades can be aggregated before the medians are known.
    """
    imputed_columns = {}
    for name, median in medians.items():
        if median.value is None:
            continue
        median_literal = cleaning.fill_value(name, median)
        source, imputed_value = (
            (f"{name}_cents", usd_cents(median_literal, "fx_rate"))
            if name in AMOUNTS
            else (name, median_literal)
        )
        null_count = (col("trades") - col(count_of(source))).cast("decimal(18,0)")
        imputed_columns[source] = zeroifnull(source) + imputed_value * null_count
        imputed_columns[count_of(source)] = col("trades")
    return raw_subtotals.withColumns(imputed_columns)


@temporary_stages()
def book_subtotals(
    book: Book,
    by: Sequence[str],
    kpis: Sequence[str] = STORED_KPIS,
    *,
    require_rates: bool = True,
) -> DataFrame:
    """Materialize subtotals of a book's cleaned trades per group and currency, reading only the required columns."""
    trades = book.kpi_trades.select(
        cleaning.get_input_columns([*by, *get_kpi_source_columns(kpis)])
    )
    if cleaning.get_fillable_columns(book, trades.columns) and not book.is_deduplicated:
        trades = stage(trades)
    return _compute_clean_subtotals(book, trades, by, kpis, require_rates)[0]


def compute_book_kpis(book: Book, by: Sequence[str]) -> DataFrame:
    """Compute KPIs from a book's trades. Raises ``MissingRateError`` if any trade has no FX rate."""
    return roll_up(book_subtotals(book, by), by)


def get_report_subtotals(
    book: Book, by: Sequence[str], kpis: Sequence[str]
) -> DataFrame:
    """Read the subtotals stored by a refresh if they exist at a fine enough grain; otherwise compute them from trades.

    Trades with no FX rate are excluded instead of raising an error.
    """
    month_columns = {
        "year_month": year_month("trade_date"),
        "month": month_number("trade_date"),
    }
    if book.kpi_dir and set(by) <= {*SUBTOTAL_GRAIN, *month_columns}:
        return read_subtotals(book.spark, book.kpi_dir).withColumns(month_columns)
    return book_subtotals(book, by, kpis, require_rates=False)


def get_report_kpis(
    book: Book, by: Sequence[str], kpis: Sequence[str] = STORED_KPIS
) -> DataFrame:
    """Compute a report's KPIs from :func:`get_report_subtotals`."""
    return roll_up(get_report_subtotals(book, by, kpis), by, kpis)


def daily_failure_rates(book: Book) -> DataFrame:
    """Compute the trade count and failure rate per day and region, without needing medians or FX rates."""
    kpis = ["transaction_count", "failure_rate_pct"]
    if book.kpi_dir:
        return get_report_kpis(book, DAILY_GRAIN, kpis)
    flagged = derive_columns(
        book.kpi_trades, [*DAILY_GRAIN, *get_kpi_source_columns(kpis)]
    )
    return roll_up(subtotals(flagged, DAILY_GRAIN, kpis), DAILY_GRAIN, kpis)


def read_kpi_tables(spark: SparkSession, kpi_dir: str) -> dict[str, DataFrame]:
    """Read the three KPI tables from ``kpi_dir`` using their declared schemas."""
    return {
        name: read_table(spark, kpi_dir, name, schema)
        for name, schema in KPI_TABLE_DDL.items()
    }


def read_subtotals(spark: SparkSession, kpi_dir: str) -> DataFrame:
    """Read the exact subtotals per day, region and asset class that a refresh writes alongside the KPI tables."""
    return read_table(spark, kpi_dir, _SUBTOTALS, _SUBTOTALS_DDL)


def build_monthly_table(totals: DataFrame) -> DataFrame:
    """Roll up subtotals by ``trade_date`` into monthly KPIs."""
    return roll_up(totals, [year_month("trade_date").alias("year_month")])


def active_counterparties(trades: DataFrame) -> DataFrame:
    """Return the exact number of distinct counterparties per region.

    Distinct counts are not additive, so they need a separate pass over just ``region`` and
    ``counterparty_id``. Shuffling on both columns avoids skew from a large region.
    """
    return trades.groupBy("region").agg(
        count_distinct("counterparty_id").alias("active_counterparties")
    )


def build_region_table(totals: DataFrame, counterparty_counts: DataFrame) -> DataFrame:
    """Compute regional KPIs and join the counts from :func:`active_counterparties`."""
    region_kpis = (
        roll_up(totals, ["region"])
        .join(counterparty_counts, "region", "left")
        .fillna({"active_counterparties": 0})
    )
    return region_kpis.select(
        "region",
        "transaction_count",
        *USD_TOTALS,
        *_MEANS,
        "active_counterparties",
        *_RATES,
    )


@dataclass(frozen=True)
class KpiAggregates:
    """Inputs to the KPI tables: subtotals at :data:`SUBTOTAL_GRAIN` or finer, and distinct counterparty counts."""

    totals: DataFrame
    active: DataFrame
    medians: Mapping[str, Median]

    def tables(self) -> dict[str, DataFrame]:
        return {
            "daily_kpi": roll_up(self.totals, DAILY_GRAIN),
            "monthly_kpi": build_monthly_table(self.totals),
            "region_kpi": build_region_table(self.totals, self.active),
        }

    def store(self, destination: str) -> dict[str, DataFrame]:
        """Overwrite the three KPI tables and the subtotals that reports reuse, then read back the KPI tables."""
        spark = self.totals.sparkSession
        measure_fields = StructType.fromDDL(_SUBTOTALS_DDL)[len(SUBTOTAL_GRAIN) :]
        sums = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measure_fields
        ]
        tables = {
            **self.tables(),
            _SUBTOTALS: self.totals.groupBy(*SUBTOTAL_GRAIN).agg(*sums),
        }
        map_concurrently(
            spark, lambda name: replace_table(tables[name], destination, name), tables
        )
        return read_kpi_tables(spark, destination)


def get_aggregate_input_columns() -> list[str]:
    """Return the trade columns needed to compute :class:`KpiAggregates`."""
    return cleaning.get_input_columns(
        [*SUBTOTAL_GRAIN, "counterparty_id", *get_kpi_source_columns()]
    )


@temporary_stages()
def book_figures(
    book: Book,
    extraction: Observation | None = None,
    *,
    staged: DataFrame | None = None,
) -> KpiAggregates:
    """Clean a book's trades once and aggregate them. Raises ``MissingRateError`` if any trade has no FX rate.

    Pass ``staged`` to reuse an already materialized copy of the book's ``kpi_trades``. Otherwise, unless the
    book is deduplicated, ``extraction`` records the in-calendar row count in its ``rows`` metric.
    """
    input_columns = get_aggregate_input_columns()
    if staged is not None:
        trades = staged.select(input_columns)
    elif book.is_deduplicated:
        trades = book.kpi_trades.select(input_columns)
    else:
        deliveries = in_calendar(book.deliveries, book.calendar).select(
            TRADES.key, "ingest_seq", *input_columns
        )
        observed = (
            deliveries.observe(extraction, count("*").alias("rows"))
            if extraction
            else deliveries
        )
        trades = stage(first_deliveries(observed).select(input_columns))

    (totals, medians), counterparty_counts = run_concurrently(
        book.spark,
        lambda: _compute_clean_subtotals(
            book, trades, SUBTOTAL_GRAIN, STORED_KPIS, require_rates=True
        ),
        lambda: checkpoint(active_counterparties(trades)),
    )
    return KpiAggregates(totals, counterparty_counts, medians)


def _compute_clean_subtotals(
    book: Book,
    trades: DataFrame,
    by: Sequence[str],
    kpis: Sequence[str],
    require_rates: bool,
) -> tuple[DataFrame, Mapping[str, Median]]:
    """Compute raw subtotals and medians concurrently, then impute. FX rates are validated after aggregation."""

    def compute_raw_subtotals() -> DataFrame:
        group_keys = [*by, "currency", "fx_rate"]
        kpi_inputs = derive_columns(
            cleaning.with_fx_rate(trades, book.fx_rates),
            [*group_keys, *get_kpi_source_columns(kpis)],
        )
        raw_subtotals = checkpoint(subtotals(kpi_inputs, group_keys, kpis))
        if require_rates:
            cleaning.check_rates(raw_subtotals)
        return raw_subtotals.where(isnotnull("fx_rate"))

    fillable_columns = cleaning.get_fillable_columns(book, trades.columns)
    raw_subtotals, medians = run_concurrently(
        book.spark,
        compute_raw_subtotals,
        lambda: exact_medians(trades, fillable_columns),
    )
    return impute_subtotals(raw_subtotals, medians), medians
