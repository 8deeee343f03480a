"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, when, xxhash64

from settlebook.functions.columns import unique_column_name
from settlebook.operators.joins import split_by_key_hashes
from settlebook.sources.scratch import stage


def keep_first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Column | str
) -> DataFrame:
    """Keep the first row per key according to ``order_by``, in one shuffle.

    Spark plans this filter as a partial group limit before the shuffle: each input task emits at
    most one row per key, so even a heavily skewed key does not create an oversized task. Unlike ``min_by``
    over a struct, it also lets unused columns be pruned from the scan.

    Ids share long prefixes, which makes them slow to sort. Sorting on their hash first reduces
    almost every comparison to a single integer comparison.
    """
    window = Window.partitionBy(F.hash(*keys), *keys).orderBy(order_by)
    row_number_col = unique_column_name(df, "_copy")
    return (
        df.withColumn(row_number_col, row_number().over(window))
        .where(f"{row_number_col} = 1")
        .drop(row_number_col)
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], also: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be duplicated and rows whose key is guaranteed unique.

    Only key hashes are shuffled. Each output DataFrame re-reads ``df``, so it should be a plain scan.
    Rows matching the ``also`` condition are counted twice, which forces them into the first DataFrame.
    """
    count_expr = count("*") if also is None else F.sum(when(also, 2).otherwise(1))
    hash_counts = df.groupBy(xxhash64(*keys).alias("key_hash")).agg(
        count_expr.alias("count")
    )
    return split_by_key_hashes(df, keys, hash_counts.where("count > 1"))


def stage_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], also: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`split_duplicate_candidates`, but stage the candidates for reuse. The unique rows take one scan of ``df``."""
    candidates = stage(split_duplicate_candidates(df, keys, also)[0])
    # Rebuilding a Bloom filter from the keys that passed it gives the same filter, so each row is in exactly one output.
    _, unique_rows = split_by_key_hashes(
        df, keys, candidates.select(xxhash64(*keys).alias("key_hash"))
    )
    return candidates, unique_rows


def first_deliveries(
    deliveries: DataFrame, *, per: str | None = None, single: DataFrame | None = None
) -> DataFrame:
    """Deduplicate trades, keeping the first delivery. Trades delivered only once skip the sort and shuffle.

    ``per`` names a low-cardinality column. If set, the first delivery is kept per trade and value of that column,
    and each trade's earliest delivery is flagged ``is_first``. A caller that has already split off the trades
    delivered only once passes those as ``single``, and only the remaining rows as ``deliveries``.
    """
    candidates, single = (
        split_duplicate_candidates(deliveries, ["transaction_id"])
        if single is None
        else (deliveries, single)
    )
    if per is None:
        return single.unionByName(
            keep_first_per_key(candidates, ["transaction_id"], "ingest_seq")
        )
    delivery_rank = row_number().over(
        Window.partitionBy("transaction_id").orderBy("ingest_seq")
    )
    deduplicated = keep_first_per_key(
        candidates, ["transaction_id", per], "ingest_seq"
    ).withColumn("is_first", delivery_rank == 1)
    return single.withColumn("is_first", lit(True)).unionByName(deduplicated)


def filter_first_deliveries(deliveries: DataFrame, condition: Column) -> DataFrame:
    """Return the trades whose first delivery matches ``condition``.

    The filter cannot be pushed below the shuffle, or a later delivery could be treated as the first.
    Non-matching rows are needed only for ordering, so their payload columns are nulled before the shuffle.
    """
    masked_columns = {
        name: when(condition, col(name))
        for name in deliveries.drop("transaction_id", "ingest_seq").columns
    }
    masked_deliveries = deliveries.withColumns({"_wanted": condition, **masked_columns})
    return first_deliveries(masked_deliveries).where("_wanted").drop("_wanted")
