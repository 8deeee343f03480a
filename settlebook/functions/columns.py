"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def lookup_value(key: Column | str, mapping: Mapping[str | int, object]) -> Column:
    """Look up a key in a small mapping of literals or expressions; return null if there is no match."""
    result = when(lit(False), None)
    for mapping_key, value in mapping.items():
        result = result.when(as_column(key) == mapping_key, value)
    return result
