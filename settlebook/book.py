"""Access to a trade book: a directory of tables and the base DataFrames used by most jobs."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from settlebook import schemas
from settlebook.functions.dates import is_within
from settlebook.functions.outcomes import is_failed
from settlebook.operators.dedupe import first_deliveries, filter_first_deliveries
from settlebook.operators.joins import in_calendar
from settlebook.sources import files
from settlebook.sources.scratch import stage
from settlebook.sources.tables import (
    MONTH_PARTITION,
    read_table,
    table_path,
    table_version,
)

# Marker files and the tables each one covers. The loader's marker means that all constraints hold.
# The snapshot marker means that redundant deliveries were removed and each trade's first delivery is flagged.
VALIDATED_MARKER = "_VALIDATED"
SNAPSHOT_MARKER = "_SNAPSHOT"
_TABLES_BY_MARKER = {
    VALIDATED_MARKER: ("trades",),
    SNAPSHOT_MARKER: ("trades", "trade_calendar"),
}


class Book:
    """The tables under ``path``, each stored as a Parquet file or directory named ``<table>.parquet``.

    Tables are loaded lazily, so the directory only needs to contain those that the current job reads.
    ``kpi_dir`` points to the KPI tables written by a refresh. When it is set, reports read those tables
    instead of the trades where possible.
    """

    def __init__(
        self, spark: SparkSession, path: str, kpi_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.kpi_dir = kpi_dir

    @cached_property
    def deliveries(self) -> DataFrame:
        """All raw rows of the ``trades`` table, including duplicates."""
        return self._stored_deliveries.drop("is_first")

    @cached_property
    def trades(self) -> DataFrame:
        """Deduplicated trades, keeping the first delivery of each. Used by the views and rules."""
        if self._is_snapshot:
            return self._stored_deliveries.where("is_first").drop("is_first")
        return (
            self.deliveries if self.is_validated else first_deliveries(self.deliveries)
        )

    @cached_property
    def failed_trades(self) -> DataFrame:
        """Failed trades, computed with a smaller shuffle than filtering :attr:`trades` would need."""
        if self.is_deduplicated:
            return self.trades.where(is_failed())
        return filter_first_deliveries(self.deliveries, is_failed())

    @cached_property
    def kpi_trades(self) -> DataFrame:
        """Trades filtered to calendar dates, then deduplicated by first delivery. Used by the KPIs.

        If a trade's first delivery has a mistyped date outside the calendar, its corrected delivery is used.
        """
        in_calendar_df = in_calendar(self.deliveries, self.calendar)
        return (
            in_calendar_df if self.is_deduplicated else first_deliveries(in_calendar_df)
        )

    @cached_property
    def calendar(self) -> DataFrame:
        return self.dimension(schemas.CALENDAR)

    @cached_property
    def counterparties(self) -> DataFrame:
        return self.dimension(schemas.COUNTERPARTIES)

    @cached_property
    def employees(self) -> DataFrame:
        return self.dimension(schemas.EMPLOYEES)

    @cached_property
    def fx_rates(self) -> DataFrame:
        """Exchange rates in US dollars per unit of each currency."""
        return read_table(self.spark, self.path, "fx_rates", schemas.FX_RATES_DDL)

    @cached_property
    def assistant_replies(self) -> DataFrame:
        """The log of questions sent to the assistant and the language model's raw replies."""
        return read_table(
            self.spark, self.path, "assistant_replies", schemas.REPLIES_DDL
        )

    @cached_property
    def is_validated(self) -> bool:
        """Whether the loader wrote the trades, guaranteeing no duplicates or missing values."""
        return self._is_marked(VALIDATED_MARKER)

    @cached_property
    def is_deduplicated(self) -> bool:
        """Whether :attr:`trades` and :attr:`kpi_trades` can be scanned without a deduplication shuffle."""
        return self.is_validated or self._is_snapshot

    def trades_between(self, start: date | None, end: date | None) -> DataFrame:
        """Return :attr:`trades` in an inclusive date range, pruning month partitions if the book is deduplicated."""
        if not self.is_deduplicated:
            return self.trades.where(is_within("trade_date", start, end))
        reader = self.spark.read.schema(
            f"{schemas.DELIVERIES_DDL}, is_first boolean, {MONTH_PARTITION} date"
        )
        month_filter = is_within(MONTH_PARTITION, start and start.replace(day=1), end)
        df = reader.parquet(table_path(self.path, "trades")).where(
            month_filter & is_within("trade_date", start, end)
        )
        return df.where("is_first IS NOT FALSE").select(self.deliveries.columns)

    def stored_trades(self) -> DataFrame:
        """Return the trade columns of :attr:`trades`, staged for reuse unless the book is already deduplicated."""
        trades_df = self.trades.select(schemas.TRADES.columns)
        return trades_df if self.is_deduplicated else stage(trades_df)

    def dimension(self, table: schemas.Table) -> DataFrame:
        return read_table(self.spark, self.path, table.stored_as, table.ddl)

    def version(self, *table_names: str) -> str:
        """Return a fingerprint of the files read for ``trades``, ``trade_calendar`` or ``fx_rates``."""
        attr_by_table = {
            "trades": "_stored_deliveries",
            "trade_calendar": "calendar",
            "fx_rates": "fx_rates",
        }
        return " ".join(
            table_version(getattr(self, attr_by_table[name]), self.path, name)
            for name in table_names
        )

    @cached_property
    def _stored_deliveries(self) -> DataFrame:
        return read_table(
            self.spark,
            self.path,
            "trades",
            f"{schemas.DELIVERIES_DDL}, is_first boolean",
        )

    @cached_property
    def _is_snapshot(self) -> bool:
        return self._is_marked(SNAPSHOT_MARKER)

    def _is_marked(self, marker: str) -> bool:
        """Check that the marker exists and matches the current table versions. Any new data file invalidates it."""
        recorded_version = files.read_text_file(
            self.spark, files.join(self.path, marker)
        )
        return recorded_version is not None and recorded_version == self.version(
            *_TABLES_BY_MARKER[marker]
        )


def replace_trades(df: DataFrame, folder: str, marker: str | None = None) -> Book:
    """Overwrite a book's trades, partitioned by month and sorted by date, then write ``marker`` if given."""
    spark = df.sparkSession
    rebalanced_df = df.withColumn(MONTH_PARTITION, trunc("trade_date", "month")).hint(
        "rebalance", MONTH_PARTITION
    )
    writer = rebalanced_df.sortWithinPartitions(
        MONTH_PARTITION, "trade_date"
    ).write.partitionBy(MONTH_PARTITION)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        table_path(folder, "trades")
    )
    book = Book(spark, folder)
    if marker:
        files.write_bytes(
            spark,
            files.join(folder, marker),
            book.version(*_TABLES_BY_MARKER[marker]).encode(),
        )
    return book
