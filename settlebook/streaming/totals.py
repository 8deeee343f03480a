"""Incrementally maintained aggregates of the fact table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from settlebook.operators.joins import prune_by_key_ranges
from settlebook.operators.reshape import union_all
from settlebook.sources.scratch import stage, temporary_stages
from settlebook.streaming.keyed_table import KeyedTable, WhenMatched

# Most groups change in every batch, so superseded row versions accumulate quickly.
_COMPACT_EVERY = 16


@dataclass(frozen=True)
class MeasureAggregation:
    """Functions to aggregate a measure, merge two partial aggregates and retract a partial aggregate.

    All ignore nulls. ``take_out`` is ``None`` for a maximum, which must be recomputed when its row is retracted.
    """

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    take_out: Callable[[Column, Column], Column] | None = None


SUM = MeasureAggregation(
    F.sum,
    lambda left, right: coalesce(left + right, left, right),
    lambda total, retracted: total - zeroifnull(retracted),
)
MAX = MeasureAggregation(F.max, greatest)
# Lower and upper bounds on a group's values, which remain valid when rows are retracted.
AT_LEAST = MeasureAggregation(F.min, least, lambda bound, _: bound)
AT_MOST = MeasureAggregation(F.max, greatest, lambda bound, _: bound)


class RunningTotals:
    """Maintain a ``trades`` count and aggregated measures per group.

    ``contributions`` maps trades to rows of the grouping ``keys`` and the measures named in ``aggregations``.
    Each batch adds the trades it wrote and retracts those it replaced, without reading other trades. A retraction
    only forces a recompute if it removes a group's maximum. A fully retracted sum is 0 rather than null.
    """

    def __init__(
        self,
        facts: KeyedTable,
        path: str,
        keys: Sequence[str],
        contributions: Callable[[DataFrame], DataFrame],
        aggregations: Mapping[str, MeasureAggregation],
    ) -> None:
        self._facts = facts
        self._keys = list(keys)
        self._contributions = contributions
        self._folds = aggregations
        schema = self._total(contributions(facts.read())).schema.toNullable().toDDL()
        self._table = KeyedTable(facts.spark, path, keys, schema)

    def read(self, *, with_emptied: bool = False) -> DataFrame:
        return (
            self._table.read()
            if with_emptied
            else self._table.read().where("trades > 0")
        )

    def catch_up(self, stale_groups: DataFrame | None = None) -> None:
        """Apply the fact table's pending batches, recomputing ``stale_groups`` as part of the first one.

        Batch n of the totals corresponds to batch n of the facts, so each is applied exactly once across restarts.
        """
        for batch_id in range(self._table.next_batch(), self._facts.next_batch()):
            self._advance(batch_id, stale_groups)
            stale_groups = None

    @temporary_stages()
    def _advance(self, batch_id: int, stale_groups: DataFrame | None) -> None:
        aggregations = {"trades": SUM, **self._folds}
        changes = self._total(self._contributions(self._facts.written_in(batch_id)))
        to_recompute = [] if stale_groups is None else [stale_groups.select(self._keys)]
        if (replaced := self._facts.replaced_in(batch_id)) is not None:
            retractions = self._total(self._contributions(replaced)).withColumnsRenamed(
                {n: f"gone_{n}" for n in aggregations}
            )
            changes = stage(changes.join(retractions, self._keys, "full"))
            to_recompute += self._without_their_maximum(changes)

        changes = changes.withColumn("is_recount", lit(False))
        if (
            to_recompute
            and not (groups := stage(union_all(to_recompute).distinct())).isEmpty()
        ):
            candidate_rows = prune_by_key_ranges(
                self._contributions(self._facts.read(batch_id)), groups, self._keys
            )
            recomputed = groups.join(
                self._total(candidate_rows), self._keys, "left"
            ).withColumn("is_recount", lit(True))
            changes = changes.join(groups, self._keys, "left_anti").unionByName(
                recomputed, allowMissingColumns=True
            )

        def merge_measure(name: str, agg: MeasureAggregation) -> Column:
            total = agg.combine(F.col(f"old.{name}"), F.col(f"new.{name}"))
            if replaced is not None and agg.take_out:
                total = agg.take_out(total, F.col(f"new.gone_{name}"))
            return when(F.col("new.is_recount"), F.col(f"new.{name}")).otherwise(total)

        self._table.upsert(
            changes,
            WhenMatched(
                values={
                    name: merge_measure(name, agg) for name, agg in aggregations.items()
                }
            ),
        )
        if (batch_id + 1) % _COMPACT_EVERY == 0:
            self._table.compact()

    def _without_their_maximum(self, changes: DataFrame) -> list[DataFrame]:
        """Find the groups whose maximum was retracted and not replaced by an equal or greater value."""
        max_columns = [
            name for name, agg in self._folds.items() if agg.take_out is None
        ]
        if not max_columns:
            return []
        stored = prune_by_key_ranges(
            self._table.read(), changes.where("gone_trades > 0"), self._keys
        )
        is_max_retracted = " OR ".join(
            f"gone_{col} = old.{col} AND (new.{col} >= old.{col}) IS NOT TRUE"
            for col in max_columns
        )
        return [
            changes.alias("new")
            .join(stored.alias("old"), self._keys)
            .where(is_max_retracted)
            .select(self._keys)
        ]

    def _total(self, df: DataFrame) -> DataFrame:
        measures = [
            agg.aggregate(name).alias(name) for name, agg in self._folds.items()
        ]
        return df.groupBy(*self._keys).agg(count("*").alias("trades"), *measures)
