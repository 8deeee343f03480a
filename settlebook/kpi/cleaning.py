"""Clean and enrich deduplicated trades for KPI aggregation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
)

from settlebook.book import Book
from settlebook.functions.dates import month_number, year_month
from settlebook.functions.numbers import cents_to_dollars, to_usd, usd_cents
from settlebook.functions.outcomes import is_failed, is_sla_met
from settlebook.operators.joins import lookup
from settlebook.operators.medians import Median, exact_medians
from settlebook.schemas import AMOUNTS, NUMBERS, TRADES
from settlebook.sources.csv_files import write_csv
from settlebook.sources.scratch import new_persistent_path, stage

NO_FAILURE_REASON = "N/A"

# A median that averages two middle values can need one more decimal place than its source column.
FILLED_TYPES = {
    **dict.fromkeys(AMOUNTS, "decimal(19,3)"),
    "processing_time": "decimal(7,2)",
}

# Several times the number of real currencies, so only a column with invalid data exceeds this limit.
_MAX_CURRENCIES_IN_ERROR = 1000


@dataclass(frozen=True)
class _Derivation:
    inputs: tuple[str, ...]
    expression: Callable[[], Column]


def _usd_derivation(
    amount_column: str, convert: Callable[[str, str], Column]
) -> _Derivation:
    return _Derivation((amount_column,), lambda: convert(amount_column, "fx_rate"))


def _profit_usd() -> Column:
    return cents_to_dollars(
        usd_cents("revenue", "fx_rate") - usd_cents("operational_cost", "fx_rate")
    ).cast("decimal(20,2)")


_OUTPUT_DERIVATIONS = {
    "fx_rate": _Derivation((), lambda: col("fx_rate")),
    **{f"{amount}_usd": _usd_derivation(amount, to_usd) for amount in AMOUNTS},
    "profit_usd": _Derivation(("revenue", "operational_cost"), _profit_usd),
    "settlement_delay_days": _Derivation(
        ("trade_date", "settlement_date"),
        lambda: datediff("settlement_date", "trade_date"),
    ),
    "is_failed": _Derivation(("status",), lambda: is_failed().cast("int")),
    "is_sla_met": _Derivation(("sla_met",), lambda: is_sla_met().cast("int")),
    "year_month": _Derivation(("trade_date",), lambda: year_month("trade_date")),
}

# Integer versions of the USD amounts and the month, which are cheaper to sum and group by.
_AGGREGATION_DERIVATIONS = {
    **{f"{amount}_cents": _usd_derivation(amount, usd_cents) for amount in AMOUNTS},
    "month": _Derivation(("trade_date",), lambda: month_number("trade_date")),
}

_DERIVATIONS = _OUTPUT_DERIVATIONS | _AGGREGATION_DERIVATIONS

CARRIED_COLUMNS = tuple(name for name in TRADES.columns if name != "trade_hour")
DERIVED_COLUMNS = tuple(_OUTPUT_DERIVATIONS)
CLEAN_COLUMNS = CARRIED_COLUMNS + DERIVED_COLUMNS


class MissingRateError(ValueError):
    """Raised when trades use a currency that has no exchange rate.

    ``currencies`` and the message list the affected currencies. If there are too many, both are truncated,
    and ``listing`` is the path to a directory of CSV files containing all ``count`` currencies.
    """

    def __init__(
        self,
        currencies: Sequence[str],
        count: int | None = None,
        listing: str | None = None,
    ) -> None:
        self.currencies = list(currencies)
        self.count = count or len(currencies)
        self.listing = listing
        suffix = (
            f" and more; all {self.count} are listed in {listing}" if listing else ""
        )
        super().__init__(
            f"No exchange rate for: {', '.join(map(repr, currencies))}{suffix}"
        )


def clean_book(
    book: Book, columns: Sequence[str] = CLEAN_COLUMNS, *, require_rates: bool = True
) -> DataFrame:
    """Return the KPI trades with nulls imputed and USD amounts, profit, settlement delay and flags added.

    Medians are computed over all KPI trades, regardless of currency or FX rate availability. Only the inputs
    of ``columns`` are read. A trade with no FX rate raises :class:`MissingRateError`, or is dropped if
    ``require_rates`` is false.
    """
    trades = with_fx_rate(
        book.kpi_trades.select(get_input_columns(columns)), book.fx_rates
    )
    may_lack_rates = True
    fillable_columns = get_fillable_columns(book, trades.columns)
    if fillable_columns and not book.is_deduplicated:
        observation = Observation()
        trades = stage(
            trades.observe(observation, count_if(isnull("fx_rate")).alias("unrated"))
        )
        may_lack_rates = observation.get.get("unrated") != 0
    if require_rates and may_lack_rates:
        check_rates(trades)
    return derive_columns(
        impute_nulls(trades, exact_medians(trades, fillable_columns)).where(
            isnotnull("fx_rate")
        ),
        columns,
    )


def get_fillable_columns(book: Book, columns: Sequence[str]) -> list[str]:
    """Return the numeric columns in ``columns`` that may contain nulls in this book."""
    return [] if book.is_validated else [name for name in NUMBERS if name in columns]


def with_fx_rate(df: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add ``fx_rate`` with a left join on currency, leaving it null for unmatched rows."""
    return lookup(df, fx_rates.select("currency", "fx_rate"), "currency", "left")


def check_rates(rated: DataFrame) -> None:
    """Raise :class:`MissingRateError` if any row has a null ``fx_rate``."""
    unmatched_currencies = (
        rated.where(col("fx_rate").isNull())
        .select("currency")
        .distinct()
        .orderBy("currency")
    )
    currencies = [
        row.currency for row in unmatched_currencies.take(_MAX_CURRENCIES_IN_ERROR + 1)
    ]
    if len(currencies) > _MAX_CURRENCIES_IN_ERROR:
        listing_path = new_persistent_path(rated.sparkSession, "unrated-currencies")
        write_csv(unmatched_currencies, listing_path, mode="errorifexists")
        raise MissingRateError(
            currencies[:-1], unmatched_currencies.count(), listing_path
        )
    if currencies:
        raise MissingRateError(currencies)


def impute_nulls(trades: DataFrame, medians: Mapping[str, Median]) -> DataFrame:
    """Fill numeric nulls with the column median, and null failure reasons with ``N/A``."""
    defaults = {name: fill_value(name, medians.get(name, Median())) for name in NUMBERS}
    defaults["failure_reason"] = lit(NO_FAILURE_REASON)
    return trades.withColumns(
        {
            name: coalesce(name, default)
            for name, default in defaults.items()
            if name in trades.columns
        }
    )


def fill_value(column: str, median: Median) -> Column:
    """Return the median as a literal cast to the column's type in ``FILLED_TYPES``."""
    return lit(median.value).cast(FILLED_TYPES[column])


def derive_columns(trades: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, computing the derived ones. USD amounts require an ``fx_rate`` column."""
    derived = {
        name: _DERIVATIONS[name].expression().alias(name)
        for name in columns
        if name in _DERIVATIONS
    }
    return trades.select([derived.get(name, name) for name in columns])


def get_input_columns(columns: Sequence[str]) -> list[str]:
    """Return the trade columns needed to compute the given cleaned columns."""
    inputs = ["currency"]
    for name in columns:
        inputs.extend(_DERIVATIONS[name].inputs if name in _DERIVATIONS else [name])
    return list(dict.fromkeys(inputs))
