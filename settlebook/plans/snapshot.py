"""Deduplicate a book once so that downstream reports can skip that step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from settlebook.book import SNAPSHOT_MARKER, Book, replace_trades
from settlebook.concurrency import map_concurrently
from settlebook.functions.dates import year_month
from settlebook.operators.dedupe import keep_first_per_key, split_duplicate_candidates
from settlebook.operators.joins import with_in_calendar_flag
from settlebook.schemas import DIMENSIONS, TRADES
from settlebook.sources import files
from settlebook.sources.tables import replace_table


def take_snapshot(spark: SparkSession, source: str, destination: str) -> Book:
    """Overwrite the book under ``destination`` with the dimensions and deduplicated deliveries of ``source``.

    Deduplication shuffles every trade key and is a large part of most reports' cost. Reports on
    deduplicated trades give the same result on the snapshot without that shuffle. Checks and
    reconciliations of the raw deliveries still need the source.
    """
    if files.is_same_location(spark, source, destination):
        raise ValueError("A snapshot cannot replace the book that it is taken of.")
    book = Book(spark, source)
    tables = {
        "fx_rates": book.fx_rates,
        **{table.stored_as: book.dimension(table) for table in DIMENSIONS},
    }
    map_concurrently(
        spark, lambda name: replace_table(tables[name], destination, name), tables
    )
    return replace_trades(
        select_snapshot_deliveries(book.deliveries, book.calendar),
        destination,
        SNAPSHOT_MARKER,
    )


def select_snapshot_deliveries(deliveries: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep each trade's first in-calendar delivery and any that could become first if the calendar is extended.

    The earliest delivery is flagged ``is_first``. Out-of-calendar deliveries are deduplicated by trade and date.
    """
    candidates, unique = split_duplicate_candidates(deliveries, [TRADES.key])
    flagged = with_in_calendar_flag(candidates, calendar)
    in_calendar = col("in_calendar")
    out_of_calendar = keep_first_per_key(
        flagged.where(~in_calendar), [TRADES.key, "trade_date"], "ingest_seq"
    )
    delivery = struct("ingest_seq", *deliveries.drop("ingest_seq").columns)
    first_deliveries = (
        flagged.where(in_calendar)
        .unionByName(out_of_calendar)
        .groupBy(F.hash(TRADES.key), TRADES.key)
        .agg(
            min_by(
                when(in_calendar, delivery), when(in_calendar, col("ingest_seq"))
            ).alias("inside"),
            sort_array(collect_list(when(~in_calendar, delivery))).alias("outside"),
        )
    )
    earlier = expr(
        "filter(outside, other -> inside IS NULL OR other.ingest_seq < inside.ingest_seq)"
    )
    return (
        first_deliveries.select(
            posexplode(array_append(earlier, col("inside"))).alias("place", "delivery")
        )
        .where("delivery IS NOT NULL")
        .selectExpr(
            *[f"delivery.{name}" for name in deliveries.columns],
            "place = 0 AS is_first",
        )
        .unionByName(unique.withColumn("is_first", lit(True)))
    )


def count_trades_by_month(snapshot: Book) -> DataFrame:
    """Count the trades included in the views and in the KPIs, by month of trade date."""
    labelled = snapshot.trades.select(
        "trade_date", lit("view_trades").alias("role")
    ).unionByName(
        snapshot.kpi_trades.select("trade_date", lit("kpi_trades").alias("role"))
    )
    return labelled.groupBy(year_month("trade_date").alias("year_month")).agg(
        *[
            count_if(col("role") == role).alias(role)
            for role in ("view_trades", "kpi_trades")
        ]
    )
