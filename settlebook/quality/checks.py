"""Warehouse constraint checks. Files do not enforce constraints, so each check reports the violations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, length, lit

from settlebook.operators.dedupe import first_deliveries
from settlebook.operators.joins import in_calendar, lookup
from settlebook.operators.reshape import explode_variants, union_all
from settlebook.schemas import FOREIGN_KEYS, TRADES, Field, Table
from settlebook.sources.scratch import checkpoint


def find_duplicate_keys(
    df: DataFrame, table: Table = TRADES, seq_col: str = "ingest_seq"
) -> DataFrame:
    """Return duplicate primary keys with their row, delivery and distinct version counts.

    Rows with the same ``seq_col`` value are copies of one delivery. Duplicates are identified from
    the key column alone, so full rows are compared only for those keys.
    """
    duplicate_keys = checkpoint(
        df.groupBy(table.key).count().where("count > 1").select(table.key)
    )
    versions = (
        lookup(df, duplicate_keys, table.key, "left_semi")
        .groupBy(*table.columns)
        .agg(
            count("*").alias("rows"),
            count_distinct(seq_col).alias("deliveries"),
            F.min(seq_col).alias("first"),
        )
    )
    return versions.groupBy(table.key).agg(
        F.sum("rows").alias("row_count"),
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("versions"),
        F.min("first").alias(f"first_{seq_col}"),
    )


def count_nulls(
    df: DataFrame, table: Table = TRADES, seq_col: str = "ingest_seq"
) -> DataFrame:
    """Return the null count and first delivery with a null for each required column, in a single scan."""
    required_cols = [field.name for field in table.fields if field.required]
    null_stats = df.selectExpr(
        "count(*) AS checked_rows",
        *[f"count_if({name} IS NULL) AS {name}_nulls" for name in required_cols],
        *[
            f"min({seq_col}) FILTER (WHERE {name} IS NULL) AS {name}_first"
            for name in required_cols
        ],
    )
    metrics = {
        name: {
            "checked_rows": "checked_rows",
            "null_rows": f"{name}_nulls",
            f"first_{seq_col}": f"{name}_first",
        }
        for name in required_cols
    }
    return null_stats.select(explode_variants("column_name", metrics))


def find_orphan_keys(
    deliveries: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return foreign key values that are missing from their dimension table. Null keys are ignored."""

    def find_unmatched(column: str, table: Table) -> DataFrame:
        fact_keys = deliveries.select("transaction_id", column).where(
            col(column).isNotNull()
        )
        dimension_keys = dimensions[table].select(col(table.key).alias(column))
        return lookup(fact_keys, dimension_keys, column, "left_anti").select(
            lit(column).alias("column_name"),
            col(column).cast("string").alias("missing_value"),
            "transaction_id",
        )

    violations = union_all(
        find_unmatched(column, table) for column, table in FOREIGN_KEYS.items()
    )
    return violations.groupBy("column_name", "missing_value").agg(
        count("*").alias("row_count"),
        count_distinct("transaction_id").alias("trade_count"),
    )


def find_limit_violations(
    df: DataFrame, table: Table = TRADES, seq_col: str = "ingest_seq"
) -> DataFrame:
    """Return one row per delivery and column that violates a range or length constraint."""
    fields = _fields_with_limits(table)
    checks = {
        field.name: {"found": _length_or_value(field), "broken": _violates_limit(field)}
        for field in fields
    }
    return (
        df.where(violates_any_limit(table))
        .select(seq_col, table.key, explode_variants("column_name", checks))
        .where("broken")
        .select(seq_col, "column_name", table.key, "found")
        .distinct()
    )


def unrated_currencies(
    deliveries: DataFrame, calendar: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Return currencies with no FX rate and, for each, the number of trades that would block the KPI refresh.

    Only trades with a delivery in such a currency can block it, so only those are deduplicated.
    """
    df = deliveries.select("transaction_id", "ingest_seq", "trade_date", "currency")
    missing_rates = checkpoint(
        lookup(df, fx_rates.select("currency"), "currency", "left_anti")
        .groupBy("transaction_id", "currency")
        .agg(
            count("*").alias("rows"),
            F.min("trade_date").alias("first"),
            F.max("trade_date").alias("last"),
        )
    )
    affected = lookup(
        df,
        missing_rates.select("transaction_id").distinct(),
        "transaction_id",
        "left_semi",
    )
    deduped = first_deliveries(in_calendar(affected, calendar)).selectExpr(
        "transaction_id", "currency", "true AS kept"
    )
    return (
        missing_rates.join(deduped, ["transaction_id", "currency"], "left")
        .groupBy("currency")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("trade_count"),
            F.min("first").alias("first_trade_date"),
            F.max("last").alias("last_trade_date"),
            count("kept").alias("blocking_trades"),
        )
    )


def violates_any_limit(table: Table) -> Column:
    """Return a predicate that is true for rows violating any length or range constraint."""
    return greatest(lit(False), *map(_violates_limit, _fields_with_limits(table)))


def _fields_with_limits(table: Table) -> list[Field]:
    return [field for field in table.fields if field.max_length or field.bounds]


def _length_or_value(field: Field) -> Column:
    """Return the value to check against the field's limit: the string length or the number itself."""
    return length(field.name) if field.max_length else col(field.name).cast("int")


def _violates_limit(field: Field) -> Column:
    return (
        _length_or_value(field) > field.max_length
        if field.max_length
        else ~_length_or_value(field).between(*field.bounds)
    )
