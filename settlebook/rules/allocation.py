"""Deterministic trade assignment and surrogate key generation, independent of row order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    isnull,
    length,
    lit,
    lpad,
    nullifzero,
    pmod,
    xxhash64,
)

from settlebook.operators.joins import lookup
from settlebook.operators.ranking import with_global_row_number
from settlebook.operators.reshape import overall


@dataclass(frozen=True)
class KeySeries:
    """Sort order and format for an entity's surrogate keys."""

    entity: str
    source_id: str
    order: Sequence[str]
    prefix: str
    digits: int


# The warehouse's key formats.
TRADE_KEYS = KeySeries(
    "trade", "transaction_id", ("trade_date", "trade_hour"), "TXN", 8
)
COUNTERPARTY_KEYS = KeySeries(
    "counterparty", "counterparty_id", ("onboard_date",), "CP", 5
)
EMPLOYEE_KEYS = KeySeries("employee", "employee_id", ("hire_date",), "EMP", 5)


def assign(trades: DataFrame, members: DataFrame, id_col: str) -> DataFrame:
    """Assign each trade to a member in its region, falling back to all ``members`` if the region has none.

    Members are numbered in region order, so each pool is a contiguous range of indexes (``seat``).
    The hash of the trade ID selects an index in its pool, and an equi-join on it finds the member.
    """
    indexed_members = with_global_row_number(
        members.select("region", id_col), ["region", id_col], "seat"
    )
    pools = indexed_members.groupBy("region").agg(
        F.min("seat").alias("first_seat"), count("*").alias("members")
    )

    trades_with_pool = lookup(
        trades.select("transaction_id", "region"), pools, "region", "left"
    ).withColumns(
        {
            "used_fallback": isnull("members"),
            "pool_size": coalesce("members", overall(members, count("*"))),
        }
    )
    member_index = coalesce("first_seat", lit(1)) + pmod(
        xxhash64("transaction_id"), nullifzero("pool_size")
    )
    assignees = indexed_members.select("seat", col(id_col).alias(f"assigned_{id_col}"))
    return lookup(
        trades_with_pool.withColumn("seat", member_index), assignees, "seat", "left"
    ).select(
        "transaction_id", "region", f"assigned_{id_col}", "pool_size", "used_fallback"
    )


def generate_keys(df: DataFrame, series: KeySeries) -> DataFrame:
    """Map each source ID to a gapless sequence number and a zero-padded key. Long numbers are never truncated."""
    sort_cols = [*series.order, series.source_id]
    return with_global_row_number(
        df.select(*sort_cols), sort_cols, "key_number"
    ).select(
        lit(series.entity).alias("entity"),
        col(series.source_id).alias("source_id"),
        "key_number",
        format_key(series.prefix, col("key_number"), series.digits).alias("issued_id"),
    )


def format_key(prefix: str, number: Column, min_digits: int) -> Column:
    """Return ``prefix`` followed by ``number``, zero-padded to at least ``min_digits`` digits."""
    number_str = number.cast("string")
    return concat(
        lit(prefix),
        lpad(number_str, greatest(length(number_str), lit(min_digits)), "0"),
    )
