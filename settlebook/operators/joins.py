"""Fact-to-dimension joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from settlebook.functions.columns import unique_column_name

BROADCAST_LIMIT_SETTING = "spark.settlebook.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_MAX_HOT_KEYS = 200
_HOT_KEY_SAMPLE_FRACTION = 0.01
_KEY_RANGES = 48
_MAX_KEY_PREFIX_LENGTH = 15

_FILTER_BITS_PER_KEY = 4
_BYTES_PER_FILTER_WORD = 64
_MIN_FILTER_WORDS = 64


def with_calendar(df: DataFrame, calendar: DataFrame, *attributes: str) -> DataFrame:
    """Join calendar attributes on ``trade_date``, dropping rows dated outside the calendar."""
    return df.join(
        broadcast_calendar(calendar, "trade_date", *attributes), "trade_date"
    )


def in_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the rows whose ``trade_date`` is in the calendar."""
    return df.join(
        broadcast_calendar(calendar, "trade_date"), "trade_date", "left_semi"
    ).select(df.columns)


def with_in_calendar_flag(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add an ``in_calendar`` flag that is true when ``trade_date`` is in the calendar."""
    days = broadcast_calendar(
        calendar.withColumn("in_calendar", lit(True)), "trade_date", "in_calendar"
    )
    return df.join(days, "trade_date", "left").fillna({"in_calendar": False})


def broadcast_calendar(
    calendar: DataFrame, date_alias: str, *attributes: str
) -> DataFrame:
    """Return the calendar with a broadcast hint. It has one row per day, so it does not grow with trade volume."""
    return broadcast(calendar.select(col("cal_date").alias(date_alias), *attributes))


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    at_most_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to a dimension that is unique on ``on`` and may be of any size.

    The dimension is measured first and broadcast if it fits the broadcast limit. Otherwise both
    sides are shuffled, with hot keys salted. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``.

    Hot keys are detected by sampling. If ``df`` is expensive to compute, pass a materialized table
    with a similar key distribution as ``like`` to sample that instead. ``at_most_bytes`` is a guaranteed
    upper bound on the dimension's size; if it is within the limit, the measurement is skipped.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension, at_most_bytes):
        return df.join(broadcast(dimension), keys, how)
    return _salted_join(
        df, dimension, keys, how, _is_hot_key(df if like is None else like, keys)
    )


def sparse_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    at_most_bytes: int | None = None,
) -> DataFrame:
    """Join like :func:`lookup` when ``df`` is unique on ``on`` and few of its rows match ``lookup_df``.

    If ``lookup_df`` is too large to broadcast, a Bloom filter limits the shuffle to candidate matches. ``how`` is
    ``inner``, ``left_semi`` or ``left_anti``, and the join keys must have the same types on both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df, at_most_bytes):
        return df.join(broadcast(lookup_df), keys, how)
    candidates, unmatched = split_by_key_hashes(
        df, keys, lookup_df.select(xxhash64(*keys).alias("key_hash"))
    )
    joined = candidates.join(lookup_df, keys, how)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def split_by_key_hashes(
    df: DataFrame, keys: Sequence[str], lookup_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate matches and definite non-matches without shuffling it.

    ``lookup_hashes`` holds the ``xxhash64`` of any number of keys in ``key_hash``. These are aggregated into a Bloom
    filter, one row per 64-bit word, that fits the broadcast limit. At the default limit and six million keys, the
    false positive rate is about 1%. More keys raise the rate, which affects performance but not correctness.
    """
    num_words = max(
        _get_broadcast_limit(df) // _BYTES_PER_FILTER_WORD, _MIN_FILTER_WORDS
    )
    key_hash, word, bits = (
        unique_column_name(df, name) for name in ("_key_hash", "_word", "_bits")
    )
    word_index = shiftrightunsigned(key_hash, 6 * _FILTER_BITS_PER_KEY) % num_words
    mask = expr(
        " | ".join(
            f"(1L << int(({key_hash} >> {6 * n}) & 63))"
            for n in range(_FILTER_BITS_PER_KEY)
        )
    )

    hashes = lookup_hashes.select(col("key_hash").alias(key_hash))
    bloom = hashes.groupBy(word_index.alias(word)).agg(bit_or(mask).alias(bits))
    probed = df.withColumn(key_hash, xxhash64(*keys)).join(
        broadcast(bloom), word_index == col(word), "left"
    )
    might_match = coalesce(bits, lit(0)).bitwiseAND(mask) == mask
    candidates, unmatched = (
        probed.where(cond).drop(key_hash, word, bits)
        for cond in (might_match, ~might_match)
    )
    return candidates, unmatched


def prune_by_key_ranges(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune a large table before a join, returning a superset of the rows whose keys are in ``lookup_df``.

    Both inputs should be materialized. Lookup values of the first key are grouped by the longest prefix that keeps
    the group count bounded, and the scan skips data outside the groups' min/max ranges. An old id among many new
    ones therefore gets its own range instead of widening theirs. If the lookup keys fit the broadcast limit,
    a semi join filters the result further.
    """

    def key_prefix(length: int) -> Column:
        return substring(col(keys[0]).cast("string"), 1, length)

    counts = lookup_df.agg(
        *[
            approx_count_distinct(key_prefix(n), 0.2)
            for n in range(_MAX_KEY_PREFIX_LENGTH + 1)
        ]
    ).first()
    prefix_length = max(
        length for length, count in enumerate(counts) if count <= _KEY_RANGES
    )
    ranges = (
        lookup_df.groupBy(key_prefix(prefix_length))
        .agg(F.min(keys[0]), F.max(keys[0]))
        .collect()
    )
    pruned = df.where(
        _any_of([col(keys[0]).between(low, high) for _, low, high in ranges])
    )
    lookup_keys = lookup_df.select(*keys)
    return (
        pruned.join(broadcast(lookup_keys), list(keys), "left_semi")
        if fits_broadcast(lookup_keys)
        else pruned
    )


def fits_broadcast(df: DataFrame, at_most_bytes: int | None = None) -> bool:
    """Return whether the uncompressed size of ``df`` is within the session's broadcast limit."""
    limit = _get_broadcast_limit(df)
    if at_most_bytes is not None and at_most_bytes <= limit:
        return True
    fixed_bytes = 16 * (len(df.columns) + 2)
    variable_bytes = [
        f"coalesce({size}, 0)" for size in map(_variable_size_sql, df.schema) if size
    ]
    [(size,)] = df.selectExpr(
        f"sum({' + '.join([f'{fixed_bytes}L', *variable_bytes])})"
    ).collect()
    return (size or 0) <= limit


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _variable_size_sql(column: StructField) -> str | None:
    """Return SQL for a value's size in bytes, or ``None`` for fixed-width types.

    Nested types use an upper bound of eight bytes per character of their JSON encoding.
    """
    name = f"`{column.name.replace('`', '``')}`"
    if isinstance(column.dataType, StringType | BinaryType):
        return f"octet_length({name})"
    if isinstance(column.dataType, ArrayType | MapType | StructType):
        return f"8L * octet_length(to_json({name}, map('ignoreNullFields', 'false')))"
    return None


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, because a long chain would overflow the optimiser's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])


def _is_hot_key(df: DataFrame, keys: list[str]) -> Column:
    """Build a predicate for the most frequent keys in a sample of ``df``. Sampling error only affects performance."""
    key_hash = xxhash64(*keys)
    counts = (
        df.select(key_hash.alias("key_hash"))
        .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("key_hash")
        .count()
    )
    return key_hash.isin(
        [row.key_hash for row in counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)]
    )


def _salted_join(
    df: DataFrame, dimension: DataFrame, keys: list[str], how: str, is_hot: Column
) -> DataFrame:
    """Join with hot keys salted across all shuffle partitions, replicating only their dimension rows.

    The salt comes from the input partition id, which distributes even identical rows and is stable
    across task retries.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = unique_column_name(df, "_salt")

    salted = df.withColumn(
        salt, when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    replicated = dimension.withColumn(
        salt, explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted.join(replicated, [*keys, salt], how).drop(salt)
