"""Weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Every shard bids for every record, and the highest bid wins. A bid depends on nothing but the record's key,
the shard's number and its weight. So a new shard takes records only into itself, a retired one gives up only
its own, and each shard's expected share is its share of the weight. Only built-in functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    floor,
    lit,
    ln,
    struct,
    xxhash64,
    zip_with,
)

from settlebook.llm.expressions import let, hash_to_unit_interval
from settlebook.llm.frames import with_group_row_number

Shards = int | Mapping[int, float]


def compute_shard_id(key: Column, shards: Shards) -> Column:
    """The shard of a record. ``shards`` is a count of equal shards, or each shard number's weight.

    Keys are hashed as text, so widening an id column moves nothing. All null keys share one shard.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "Give at least one shard, and a positive, finite weight for each."
        )
    numbers = lit(list(weights))
    sizes = lit([float(weight) for weight in weights.values()])

    def winner(hashed: Column) -> Column:
        def bid(shard: Column, weight: Column) -> Column:
            amount = weight / -ln(hash_to_unit_interval(xxhash64(hashed, shard)))
            return struct(amount.alias("amount"), shard.alias("shard"))

        return array_max(zip_with(numbers, sizes, bid))["shard"]

    return let(xxhash64(key.cast("string")), winner)


def assign_shards(
    rows: DataFrame, shards: Shards, key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add ``shard``, and ``slot``: the row's place in its shard, gapless from 0 in a repeatable shuffled order.

    ``key`` decides the shard and ``row_id`` the slot, so a key that very many rows share keeps them together
    without putting them into one task. Every row stays, whatever its other columns hold; those of the two new
    names are replaced. Repeated rows take adjacent slots. An empty table gives an empty one.
    """
    return with_group_row_number(
        rows.withColumn("shard", compute_shard_id(col(key), shards)),
        "shard",
        [row_id],
        "slot",
    )


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write rows from :func:`assign_shards` to a new folder, as ``shard=N`` folders of files in slot order.

    Tasks take stretches of ``rows_per_file`` slots, so a shard of any size is written in parallel.
    """
    stretches = assigned.repartition("shard", floor(col("slot") / rows_per_file))
    writer = stretches.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(path)
