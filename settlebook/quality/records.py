"""Parse CSV lines into typed records and validate them against a star schema table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    expr,
    get,
    inline,
    isnull,
    lit,
    size,
    struct,
    when,
)

from settlebook.functions.csv_text import parse_field, split_line
from settlebook.quality.checks import violates_any_limit
from settlebook.schemas import Field, Table

BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
MISSING_VALUE = "missing_value"

QUARANTINE_COLUMNS = ("file_name", "line_no", "fault", "line")
QUARANTINE_DDL = "file_name string, line_no bigint, fault string, line string"


class BadRecordError(ValueError):
    """Raised when a strict read or load encounters an invalid record."""


def is_record() -> Column:
    """Return a predicate that excludes each file's header line."""
    return col("line_no") > 1


def parse_records(lines: DataFrame, table: Table, *, strict: bool = False) -> DataFrame:
    """Parse each record into a typed row, mapping fields to columns by position.

    A record with the wrong field count or an unparseable field is flagged as ``malformed`` and its
    values are set to null. If ``strict`` is set, :class:`BadRecordError` is raised instead.
    Lengths, ranges and required fields are not checked.
    """
    records = _parse_fields(lines, table).withColumn(
        "malformed", isnull("fields") | _has_unparseable_field(table)
    )
    if strict:
        raise_on_first_rejected(
            records.where("malformed").withColumn("fault", lit("malformed")), table
        )
    values = when(~col("malformed"), struct(*table.columns)).alias("values")
    return records.select("line_id", "malformed", values).select(
        "line_id", "malformed", "values.*"
    )


def validate_records(lines: DataFrame, table: Table) -> DataFrame:
    """Return each record's raw line, typed columns and first row-level validation error (``fault``), if any."""
    required_fields = [field for field in table.fields if field.required]
    fault = (
        when(isnull("fields"), BAD_SHAPE)
        .when(_has_unparseable_field(table) | violates_any_limit(table), BAD_VALUE)
        .when(
            _count_non_null_fields(required_fields) < len(required_fields),
            MISSING_VALUE,
        )
    )
    return _parse_fields(lines, table).withColumn("fault", fault).drop("fields")


def profile_fields(lines: DataFrame, table: Table) -> DataFrame:
    """Return the empty count, invalid count and first invalid value for each column.

    Records with the wrong field count are excluded.
    """
    column_stats = []
    for position, field in enumerate(table.fields):
        raw_value = f"fields[{position}]"
        is_unparseable = f"{raw_value} != '' AND {field.name} IS NULL"
        is_invalid = (
            f"length({raw_value}) > {field.max_length}"
            if field.max_length
            else is_unparseable
        )
        column_stats.append(
            f"""struct(
                '{table.name}' AS table_name,
                '{field.name}' AS column_name,
                count(fields) AS checked_fields,
                count_if({raw_value} = '') AS empty_fields,
                count_if({is_invalid}) AS misfit_fields,
                min(line_id) FILTER (WHERE {is_invalid}) AS first_misfit_line_id,
                min_by({raw_value}, line_id) FILTER (WHERE {is_invalid}) AS first_misfit_value)"""
        )
    return (
        _parse_fields(lines, table)
        .selectExpr(f"array({', '.join(column_stats)}) AS columns")
        .select(inline("columns"))
    )


def raise_on_first_rejected(rejected: DataFrame, table: Table) -> None:
    """Raise :class:`BadRecordError` for the first rejected line, if any."""
    row = (
        rejected.select("file_name", "line_no", "fault")
        .orderBy("file_name", "line_no")
        .first()
    )
    if row is not None:
        raise BadRecordError(
            f"{table.name}: line {row.line_no} of {row.file_name} is refused ({row.fault})"
        )


def _parse_fields(lines: DataFrame, table: Table) -> DataFrame:
    """Add a ``fields`` array (null if the field count is wrong) and one typed column per field."""
    tokenized = lines.where(is_record()).withColumn("fields", split_line(col("line")))
    size_checked = tokenized.withColumn(
        "fields", when(size("fields") == len(table.fields), col("fields"))
    )
    return size_checked.withColumns(
        {
            field.name: parse_field(get("fields", position), field.type)
            for position, field in enumerate(table.fields)
        }
    )


def _has_unparseable_field(table: Table) -> Column:
    """Detect parse failures by checking for more non-empty raw fields than non-null typed columns.

    Counting generates far less code than checking each field. This keeps the parser under the JVM's
    8,000-byte method limit for JIT compilation, above which it runs four times slower.
    """
    return size(array_remove("fields", "")) > _count_non_null_fields(table.fields)


def _count_non_null_fields(fields: Sequence[Field]) -> Column:
    return expr(" + ".join(f"int({field.name} IS NOT NULL)" for field in fields))
