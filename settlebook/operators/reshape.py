"""Helpers for unions, unpivoting and subtotals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, grouping_id, inline, lit, struct

from settlebook.functions.columns import as_column, lookup_value


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def explode_variants(
    label_col: str, variants: Mapping[str, Mapping[str, Column | str]]
) -> Column:
    """Build a ``select`` expression that emits one row per variant: its name in ``label_col``, then its columns."""
    structs = [
        struct(
            lit(variant).alias(label_col),
            *[as_column(value).alias(name) for name, value in columns.items()],
        )
        for variant, columns in variants.items()
    ]
    return inline(array(*structs))


def aggregate_grouping_sets(
    df: DataFrame,
    label_col: str,
    grouping_sets: Mapping[str, Sequence[str]],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Aggregate at several grains in one pass. ``grouping_sets`` maps each grain's name to its grouping columns.

    An empty grouping set yields a grand total row even for empty input. An all-null padding row is
    added to guarantee this, so ``aggregates`` must ignore nulls.
    """
    keys = list(
        dict.fromkeys(
            column for columns in grouping_sets.values() for column in columns
        )
    )
    names_by_grouping_id = {
        sum(
            2**bit for bit, key in enumerate(reversed(keys)) if key not in columns
        ): name
        for name, columns in grouping_sets.items()
    }
    padding = df.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("_real")
    )
    grouped = (
        df.withColumn("_real", lit(True))
        .unionByName(padding, allowMissingColumns=True)
        .groupingSets([list(columns) for columns in grouping_sets.values()], *keys)
        .agg(
            grouping_id().alias("_level"),
            F.max("_real").alias("_real"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
    )
    is_grand_total = col("_level") == 2 ** len(keys) - 1
    return grouped.where(col("_real") | is_grand_total).select(
        lookup_value("_level", names_by_grouping_id).alias(label_col),
        *keys,
        *aggregates,
    )


def overall(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery."""
    return df.agg(aggregate).scalar()
