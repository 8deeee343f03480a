"""Batch statements that share a SQL template into a single query.

Most questions repeat the same few queries with different dates, regions and ids. Running each statement
separately would make the number of Spark jobs grow with the log, so statements that differ only in such
values are grouped into a *query family*:

* lookups, whose ``WHERE`` only compares columns with literals, become one join against the literals;
* top-N queries, which differ only in their ``LIMIT``, are sliced from the result with the largest limit;
* any other statement runs on its own as a single-member family.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    transform,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

from settlebook.assistant.desk import (
    SqlExecutor,
    rename_columns_by_position,
    head_with_row_numbers,
)
from settlebook.operators.joins import lookup
from settlebook.sources.scratch import checkpoint

_LITERAL = r"'([^'\\]*+)'"
_NAME = r"[a-z_]\w*+"
_EQUALS = rf"{_NAME}\s*+=\s*+(?:date\s*+)?{_LITERAL}"
_COMPARISON = rf"{_NAME}\s*+(?:[<>]=?|=)\s*+(?:date\s*+)?{_LITERAL}"
_FROM_WHERE = r"\s++from\s++\w++\s++where\s++"
_AGGREGATE = r"(?:count|sum|avg|min|max)\([\w*]++\)(?:\s++as\s++\w++)?"
_SELECT_COLUMNS = rf"select\s++(?:\*|{_NAME}(?:,\s*+{_NAME})*+){_FROM_WHERE}"
_SELECT_AGGREGATES = rf"select\s++{_AGGREGATE}(?:,\s*+{_AGGREGATE})*+{_FROM_WHERE}"

# SELECT a, b FROM t WHERE c = 'x' AND d >= DATE 'y', or SELECT count(*) FROM t WHERE c = 'x' AND d = 'y'.
_LOOKUP = rf"(?i)\A(?:{_SELECT_COLUMNS}{_EQUALS}(?:\s++and\s++{_COMPARISON})*+|{_SELECT_AGGREGATES}{_EQUALS}(?:\s++and\s++{_EQUALS})*+);?\z"

# SELECT a, b FROM t WHERE c IN ('x', 'y'), treated as one lookup per distinct literal.
_LIST_LOOKUP = rf"(?i)\A({_SELECT_COLUMNS}{_NAME})\s++in\s*+\({_LITERAL}(?:,\s*+{_LITERAL})*+\);?\z"

_TOP_N = r"(?is)\A(.*\slimit)\s++([0-9]++);?\z"
_ROWS_PER_BUCKET = 4096


def assign_query_families(statements: DataFrame) -> DataFrame:
    """Assign each distinct ``sql_text`` a ``statement_id`` and a query family (``kind`` and ``template``).

    Per-statement parameters go in ``length`` (the limit of a top-N query) and ``literals`` (one
    array of values for each lookup against the template). The ids are only stable once the
    result is materialised.
    """
    sql_text = col("sql_text")
    limit = regexp_extract(sql_text, _TOP_N, 2).try_cast("int")
    is_lookup = sql_text.rlike(_LOOKUP)
    is_list_lookup = sql_text.rlike(_LIST_LOOKUP)
    is_top_n = limit.isNotNull()
    literals = regexp_extract_all(sql_text, lit(_LITERAL), 1)
    in_list_params = transform(array_distinct(literals), lambda literal: array(literal))
    template = (
        when(is_lookup, regexp_replace(rtrim(sql_text, lit(";")), _LITERAL, "?"))
        .when(
            is_list_lookup,
            concat(regexp_extract(sql_text, _LIST_LOOKUP, 1), lit(" = ?")),
        )
        .when(is_top_n, regexp_extract(sql_text, _TOP_N, 1))
        .otherwise(sql_text)
    )
    return statements.withColumns(
        {
            "statement_id": monotonically_increasing_id(),
            "kind": when(is_lookup | is_list_lookup, "lookup")
            .when(is_top_n, "top_n")
            .otherwise("single"),
            "template": template,
            "literals": when(is_lookup, array(literals)).when(
                is_list_lookup, in_list_params
            ),
            "length": limit,
        }
    )


def run_query_family(
    desk: SqlExecutor, members: DataFrame, kind: str, template: str
) -> DataFrame:
    """Return the result rows for all members, prefixed with two columns: the statement id and a row sort key."""
    runner = {"lookup": _run_lookups, "top_n": _run_top_n, "single": _run_single}[kind]
    return runner(desk, members, template)


def _run_single(desk: SqlExecutor, members: DataFrame, template: str) -> DataFrame:
    is_ordered = re.search(r"order\s+by", template, re.IGNORECASE)
    position = monotonically_increasing_id() if is_ordered else lit(0)
    return desk.select(template).select(
        members.select(F.max("statement_id")).scalar(), position, "*"
    )


def _run_top_n(desk: SqlExecutor, members: DataFrame, template: str) -> DataFrame:
    [(max_limit,)] = members.agg(F.max("length")).collect()
    top_rows = desk.select(f"{template} {max_limit}")
    numbered = head_with_row_numbers(top_rows, max_limit)
    # Bucket the range join by row number so its cost scales with the actual row count, however large the limit.
    bucket_ids = sequence(lit(0), (col("length") / _ROWS_PER_BUCKET).cast("int"))
    member_buckets = members.select(
        "statement_id", "length", explode(bucket_ids).alias("stretch")
    )
    limited = member_buckets.join(
        numbered, expr(f"stretch = row_no div {_ROWS_PER_BUCKET} AND row_no <= length")
    )
    return limited.select("statement_id", *numbered.columns).toDF(
        "statement_id", "row_no", *top_rows.columns
    )


def _run_lookups(desk: SqlExecutor, members: DataFrame, template: str) -> DataFrame:
    """Run the template without its ``WHERE`` clause, prepending the filter columns, then join on the literals.

    The statement is resolved against its source table only, so it has the same semantics as when run alone.
    """
    select_list, table, where_clause = re.fullmatch(
        r"(?is)select(.*)\sfrom\s+(\w+)\s+where(.*)", template
    ).groups()
    filter_cols, operators, date_flags = zip(
        *re.findall(r"(?i)(\w+)\s*([<>=]+)\s*(date)?\s*\?", where_clause)
    )
    filter_cols_sql = ", ".join(
        f"CAST({name} AS DATE)" if is_date else name
        for name, is_date in zip(filter_cols, date_flags)
    )
    agg_funcs = re.findall(r"(\w+)\(", select_list.lower())
    unfiltered = desk.select(
        f"SELECT {filter_cols_sql}, {select_list} FROM {table} {'GROUP BY ALL' if agg_funcs else ''}"
    )

    df = rename_columns_by_position(unfiltered)
    filter_types = {
        field.name: _get_comparison_type(field.dataType)
        for field in df.schema[: len(filter_cols)]
    }
    value_cols = df.columns[len(filter_cols) :]
    df = df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in filter_types.items()}
    )
    join_keys = [name for name, op in zip(filter_types, operators) if op == "="]
    range_predicates = [
        f"{name} {op} {name}_bound"
        for name, op in zip(filter_types, operators)
        if op != "="
    ]
    literal_cols = [
        col("literals")[i]
        .cast(dtype)
        .alias(name if name in join_keys else f"{name}_bound")
        for i, (name, dtype) in enumerate(filter_types.items())
    ]
    lookup_params = members.select(
        "statement_id", explode("literals").alias("literals")
    )
    lookup_params = checkpoint(
        lookup_params.select("statement_id", *literal_cols).distinct()
    )

    if agg_funcs:
        matched = lookup_params.join(df, join_keys, "left")
        matched = matched.fillna(
            0, [name for name, func in zip(value_cols, agg_funcs) if func == "count"]
        )
    else:
        matched = lookup(df, lookup_params, join_keys).where(
            " AND ".join(["true", *range_predicates])
        )
    result = matched.select("statement_id", lit(0), *value_cols)
    return result.toDF(
        "statement_id", "position", *unfiltered.columns[len(filter_cols) :]
    )


def _get_comparison_type(data_type: DataType) -> DataType | str:
    """Return the type Spark coerces to when comparing a column with a string literal."""
    if isinstance(data_type, IntegralType):
        return "bigint"
    return "double" if isinstance(data_type, FractionalType) else data_type
