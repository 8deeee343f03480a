"""Strict CSV parsing and formatting as column expressions.

Spark's CSV parser is permissive: it repairs misplaced quotes, accepts ``1,200.50`` as a number and reads
``2021-3-4`` as a date. A loader must reject those with a reason, so lines are validated here instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

# Required text format for each type. The cast then checks that the value is valid and in range.
_TYPE_PATTERNS = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:true|false)",
    "smallint": r"-?[0-9]++",
    "decimal": r"-?[0-9]++(?:\.[0-9]++)?",
}


def split_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields; return null if a quote is misplaced or unclosed."""

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",", -1)).when(
        line.rlike(_VALID_LINE_PATTERN), transform(raw_fields, unquote)
    )


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a field as ``data_type``; return null if empty or invalid. Extra decimals round half away from zero."""
    if data_type == "string":
        return nullif(text, lit(""))
    pattern = _TYPE_PATTERNS[data_type.partition("(")[0]]
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def format_line(values: Sequence[Column]) -> Column:
    """Format values as a CSV line. Nulls are empty, and only fields with a comma, quote or line break are quoted."""

    def quote_if_needed(text: Column) -> Column:
        escaped = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike('[,"\r\n]'), escaped).otherwise(text)

    return array_join(
        transform(array(*[value.cast("string") for value in values]), quote_if_needed),
        ",",
        "",
    )
