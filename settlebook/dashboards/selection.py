"""A book's datasets, filtered by dashboard slicers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from settlebook.book import Book
from settlebook.dashboards.measures import NO_FILTERS, Slicers
from settlebook.kpi import tables
from settlebook.views import definitions


@dataclass(frozen=True)
class Selection:
    """A filtered view of a book.

    Slicers are applied after deduplication and cleaning, so they never change a median or which duplicate is kept.
    """

    book: Book
    slicers: Slicers = NO_FILTERS

    def subtotals(
        self, by: Sequence[str], kpis: Sequence[str] = tables.STORED_KPIS
    ) -> DataFrame:
        grain = (
            by
            if self.slicers == NO_FILTERS
            else list(dict.fromkeys([*by, *tables.DAILY_GRAIN]))
        )
        return self._sliced(tables.get_report_subtotals(self.book, grain, kpis))

    def kpis(
        self, by: Sequence[str], kpis: Sequence[str] = tables.STORED_KPIS
    ) -> DataFrame:
        return tables.roll_up(self.subtotals(by, kpis), by, kpis)

    def daily_failure_rates(self) -> DataFrame:
        return self._sliced(tables.daily_failure_rates(self.book))

    def trades(self) -> DataFrame:
        return self._sliced(
            self.book.trades_between(self.slicers.start, self.slicers.end)
        )

    def failed_trades(self) -> DataFrame:
        return self._sliced(self.book.failed_trades)

    def counterparty_totals(self) -> DataFrame:
        return definitions.counterparty_totals(self.trades(), self.book.counterparties)

    def employee_productivity(self) -> DataFrame:
        return definitions.employee_productivity(self.trades(), self.book.employees)

    def _sliced(self, df: DataFrame) -> DataFrame:
        return self.slicers.apply(
            df, self.book.calendar if self.slicers.calendar_filter else None
        )
