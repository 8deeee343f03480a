"""Live monitoring tables for the operations desk, corrected as late and duplicate deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from settlebook.functions.numbers import MONEY_TOTAL, percentage, ratio
from settlebook.functions.outcomes import is_failed, is_sla_met
from settlebook.sources import files
from settlebook.streaming.facts import FirstDeliveries
from settlebook.streaming.totals import MAX, SUM, RunningTotals


class SettlementMonitor:
    """Tracks trade, failure and SLA breach counts per region and trade hour."""

    _HOUR = ("trade_date", "trade_hour", "region")

    def __init__(self, spark: SparkSession, destination: str) -> None:
        self.folder = files.join(destination, "settlement_monitor")
        columns = [*self._HOUR, "status", "sla_met", "processing_time"]
        self._facts = FirstDeliveries(spark, self.folder, columns, by_month=True)
        self.inputs = self._facts.inputs
        self._hours = RunningTotals(
            self._facts.table,
            files.join(self.folder, "hours"),
            self._HOUR,
            self._contributions,
            {"failed_trades": SUM, "sla_breaches": SUM, "max_processing_time": MAX},
        )

    def apply(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        self._facts.apply(batch_df)
        self._hours.catch_up()

    def read(self) -> DataFrame:
        return self._hours.read().select(
            "region",
            "trade_date",
            "trade_hour",
            col("trades").alias("total_trades"),
            "failed_trades",
            "sla_breaches",
            ratio("failed_trades", "trades").alias("failure_rate"),
            "max_processing_time",
        )

    def _contributions(self, trades_df: DataFrame) -> DataFrame:
        return trades_df.where(col("trade_hour").between(0, 23)).select(
            *self._HOUR,
            is_failed().cast("int").alias("failed_trades"),
            (~is_sla_met()).cast("int").alias("sla_breaches"),
            col("processing_time").alias("max_processing_time"),
        )


class CounterpartyScorecard:
    """Tracks trade counts, failures, revenue and the latest trade and failure dates per counterparty.

    Totals are also kept for unknown ids, so a late-arriving counterparty appears with its full history.
    """

    def __init__(self, spark: SparkSession, destination: str) -> None:
        self.folder = files.join(destination, "counterparty_scorecard")
        self._facts = FirstDeliveries(
            spark, self.folder, ["counterparty_id", "trade_date", "status", "revenue"]
        )
        self.inputs = self._facts.inputs
        self._totals = RunningTotals(
            self._facts.table,
            files.join(self.folder, "scorecard"),
            ["counterparty_id"],
            self._contributions,
            dict.fromkeys(["failed_trades", "total_revenue", "revenue_count"], SUM)
            | dict.fromkeys(["last_trade_date", "last_failed_date"], MAX),
        )

    def apply(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        self._facts.apply(batch_df)
        self._totals.catch_up()

    def read(self, counterparties_df: DataFrame) -> DataFrame:
        return counterparties_df.join(self._totals.read(), "counterparty_id").select(
            "counterparty_id",
            "risk_rating",
            col("trades").alias("total_trades"),
            "failed_trades",
            percentage("failed_trades", "trades").alias("failure_rate_pct"),
            when(col("revenue_count") > 0, col("total_revenue"))
            .cast(MONEY_TOTAL)
            .alias("total_revenue"),
            "last_trade_date",
            "last_failed_date",
        )

    def _contributions(self, trades_df: DataFrame) -> DataFrame:
        return trades_df.where("counterparty_id IS NOT NULL").select(
            "counterparty_id",
            is_failed().cast("int").alias("failed_trades"),
            col("revenue").alias("total_revenue"),
            isnotnull("revenue").cast("int").alias("revenue_count"),
            col("trade_date").alias("last_trade_date"),
            when(is_failed(), col("trade_date")).alias("last_failed_date"),
        )
