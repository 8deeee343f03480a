"""Scheduled daily job: refresh the KPI tables, then write the morning briefing."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, lit

from settlebook.assistant.language_model import Model, generate_commentary
from settlebook.plans.refresh import Refresh, refresh_kpis
from settlebook.sources import files
from settlebook.sources.csv_files import write_csv

logger = logging.getLogger(__name__)

BRIEFING_FOLDER = "briefing"

_BRIEFING_QUESTION = "How are the regions doing, and have failures, service levels or profit worsened lately?"


@dataclass(frozen=True)
class DailyRun:
    """The result of a daily run. The output of a failed or skipped step is ``None``."""

    refresh: Refresh | None
    briefing: DataFrame | None
    commentary: str | None = None
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        return self.error is None


def run_daily(
    spark: SparkSession, source: str, destination: str, model: Model | None = None
) -> DailyRun:
    """Refresh the KPI tables under ``destination`` and write the briefing there as CSV.

    If ``model`` is given, it generates commentary on the briefing for the caller to distribute.
    A failed refresh stops the run. A failed briefing leaves the refreshed tables in place.
    """
    refresh = None
    try:
        refresh = refresh_kpis(spark, source, destination)
        briefing_df = briefing(
            refresh.tables["region_kpi"], refresh.tables["monthly_kpi"]
        )
        write_csv(briefing_df, files.join(destination, BRIEFING_FOLDER))
        commentary = (
            generate_commentary(briefing_df, _BRIEFING_QUESTION, model)
            if model
            else None
        )
    except Exception as error:
        logger.exception("The %s failed", "refresh" if refresh is None else "briefing")
        return DailyRun(refresh, None, error=error)
    return DailyRun(refresh, briefing_df, commentary)


def briefing(
    region_kpi: DataFrame, monthly_kpi: DataFrame, months: int = 3
) -> DataFrame:
    """Return all-time KPIs sorted by region, followed by KPIs for the latest months, newest first."""
    regions = region_kpi.withColumn("grain", lit("region_total"))
    latest = (
        monthly_kpi.orderBy(desc("year_month"))
        .limit(months)
        .withColumn("grain", lit(f"last_{months}_months"))
    )
    return (
        regions.unionByName(latest, allowMissingColumns=True)
        .select("grain", "region", "year_month", *region_kpi.drop("region").columns)
        .orderBy(asc_nulls_last("region"), desc("year_month"))
    )
