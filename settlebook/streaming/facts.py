"""Persisted trade tables holding either the first delivery or the current state of each trade.

Both keep the minimum or maximum ``ingest_seq`` per trade, so upserts are idempotent and
order-independent, and neither needs the stream's batch id.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    when,
)

from settlebook.operators.dedupe import (
    first_deliveries,
    split_duplicate_candidates,
    stage_duplicate_candidates,
)
from settlebook.schemas import TRADES
from settlebook.sources import files
from settlebook.sources.scratch import temporary_stages
from settlebook.streaming.keyed_table import KeyedTable, WhenMatched

_FIRST_COMPACTION = 16


class FirstDeliveries:
    """Fact table of first deliveries. An earlier delivery replaces the stored row even if it arrives late.

    Pass ``columns`` to read and store only the columns a job needs.
    Set ``by_month`` to partition by trade month for jobs that look up trades by date.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Collection[str] = tuple(TRADES.columns),
        by_month: bool = False,
    ) -> None:
        projected = replace(
            TRADES,
            fields=tuple(
                field for field in TRADES.fields if field.name in {TRADES.key, *columns}
            ),
        )
        self.folder = folder
        self.inputs = [*projected.columns, "ingest_seq"]
        schema = f"{projected.ddl}, ingest_seq bigint"
        date_column = "trade_date" if by_month else None
        self.table = KeyedTable(
            spark, files.join(folder, "trades"), [projected.key], schema, date_column
        )

    def apply(
        self,
        batch_df: DataFrame,
        batch_id: int | None = None,
        *,
        single: DataFrame | None = None,
    ) -> None:
        """Upsert deliveries. Trades already split off as having no duplicates can be passed as ``single``."""
        is_earlier = expr("new.ingest_seq < old.ingest_seq")
        self.table.upsert(
            first_deliveries(batch_df, single=single), WhenMatched(is_earlier)
        )
        _compact_when_due(self.table)

    def read(self) -> DataFrame:
        return self.table.read()


class CurrentTrades:
    """Latest delivery of each trade, flagged if it differs from the first delivery (the one KPIs use).

    The first delivery's payload is stored in ``original`` only for trades with a later delivery.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.inputs = [*TRADES.columns, "ingest_seq"]
        schema = f"{TRADES.ddl}, ingest_seq bigint, first_ingest_seq bigint, original struct<{TRADES.ddl}>"
        self.table = KeyedTable(
            spark, files.join(folder, "trades"), [TRADES.key], schema
        )

    def apply(
        self,
        batch_df: DataFrame,
        batch_id: int | None = None,
        *,
        unseen: DataFrame | None = None,
    ) -> None:
        """Upsert deliveries. New trades already split off as having no duplicates can be passed as ``unseen``."""
        is_later = expr("new.ingest_seq > old.ingest_seq")
        is_earlier = expr("new.first_ingest_seq < old.first_ingest_seq")
        update_exprs = {
            name: when(is_later, col(f"new.{name}")).otherwise(col(f"old.{name}"))
            for name in [*TRADES.columns[1:], "ingest_seq"]
        }
        update_exprs["first_ingest_seq"] = least(
            "new.first_ingest_seq", "old.first_ingest_seq"
        )
        update_exprs["original"] = when(is_earlier, _original_content("new")).otherwise(
            _original_content("old")
        )
        when_matched = WhenMatched(is_later | is_earlier, update_exprs)
        if unseen is None:
            duplicate_candidates_df, unique_df = split_duplicate_candidates(
                batch_df, [TRADES.key]
            )
            self.table.upsert(
                _aggregate_first_and_last(duplicate_candidates_df).unionByName(
                    _to_unamended_rows(unique_df)
                ),
                when_matched,
            )
        else:
            self.table.upsert(
                _aggregate_first_and_last(batch_df),
                when_matched,
                _to_unamended_rows(unseen),
            )
        _compact_when_due(self.table)

    @temporary_stages()
    def backfill(self, deliveries_df: DataFrame, num_batches: int) -> None:
        """Backfill historical deliveries in roughly equal batches to bound the rows shuffled per batch.

        If the table starts empty, only trades duplicated in the history can match a stored row. These
        are identified once for all batches, and all other trades skip staging and the key lookup.
        """
        percentiles = [i / num_batches for i in range(1, num_batches)]
        boundaries = (
            deliveries_df.agg(
                percentile_approx("ingest_seq", percentiles, 100)
            ).first()[0]
            if percentiles
            else None
        )
        batch_filters = []
        lower_bound_filter = lit(True)
        for boundary in boundaries or []:
            batch_filters.append(lower_bound_filter & (col("ingest_seq") <= boundary))
            lower_bound_filter = col("ingest_seq") > boundary
        batch_filters.append(lower_bound_filter)

        if self.table.batches() or not boundaries:
            for batch_filter in batch_filters:
                self.apply(deliveries_df.where(batch_filter))
        else:
            duplicate_candidates_df, unique_df = stage_duplicate_candidates(
                deliveries_df.select(self.inputs), [TRADES.key]
            )
            for batch_filter in batch_filters:
                self.apply(
                    duplicate_candidates_df.where(batch_filter),
                    unseen=unique_df.where(batch_filter),
                )

    def read(self) -> DataFrame:
        stored_df = self.table.read().alias("trade")
        first_delivery = _original_content("trade")
        return stored_df.select(
            *TRADES.columns,
            "ingest_seq",
            "first_ingest_seq",
            first_delivery["status"].alias("first_status"),
            (
                isnotnull("original") & (col("original") != struct(*TRADES.columns))
            ).alias("amended"),
        )


def _compact_when_due(table: KeyedTable) -> None:
    """Compact each time the batch count doubles, so each trade is rewritten about twice in total."""
    num_batches = table.next_batch()
    if num_batches >= _FIRST_COMPACTION and num_batches.bit_count() == 1:
        table.compact()


def _aggregate_first_and_last(deliveries_df: DataFrame) -> DataFrame:
    """Aggregate deliveries to one row per trade. Partial aggregation keeps the shuffle small for hot keys."""
    payload = struct(*TRADES.columns)
    first_last_df = deliveries_df.groupBy(F.hash(TRADES.key), TRADES.key).agg(
        max_by(payload, "ingest_seq").alias("last"),
        min_by(payload, "ingest_seq").alias("first"),
        F.max("ingest_seq").alias("ingest_seq"),
        F.min("ingest_seq").alias("first_ingest_seq"),
    )
    original = when(col("first_ingest_seq") < col("ingest_seq"), col("first"))
    return first_last_df.select(
        "last.*", "ingest_seq", "first_ingest_seq", original.alias("original")
    )


def _to_unamended_rows(single: DataFrame) -> DataFrame:
    """Project single-delivery trades to the table schema, treating that delivery as both first and last."""
    return single.selectExpr(
        *TRADES.columns,
        "ingest_seq",
        "ingest_seq AS first_ingest_seq",
        "NULL AS original",
    )


def _original_content(table_alias: str) -> Column:
    return coalesce(
        f"{table_alias}.original",
        struct(*[f"{table_alias}.{name}" for name in TRADES.columns]),
    )
