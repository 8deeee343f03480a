"""Batch-execute the LLM-generated SQL for a log of questions.

Statements are deduplicated, and those in the same query family run as one query. Only each family's
template is collected to the driver; results are summarised on the executors.
"""

from __future__ import annotations

import re
import uuid
from contextlib import nullcontext
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    collect_list,
    concat_ws,
    count,
    format_string,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from settlebook.assistant import guard
from settlebook.assistant.desk import (
    PREVIEW_ROWS,
    SqlExecutor,
    rename_columns_by_position,
)
from settlebook.assistant.families import assign_query_families, run_query_family
from settlebook.concurrency import map_concurrently, time_limit
from settlebook.functions.csv_text import format_line
from settlebook.kpi.cleaning import MissingRateError
from settlebook.operators.joins import lookup
from settlebook.operators.ranking import get_top_n
from settlebook.sources import files
from settlebook.sources.scratch import create_scratch_folder, stage

ANSWERED = "answered"
FAILED = "failed"
REFUSED = "refused"

_ANSWERS_DDL = "sql_text string, row_count bigint, preview string, summary string"
_FAMILIES_PER_BATCH = 256
# Number format with enough optional decimal places to represent the smallest double.
_FULL_PRECISION_FORMAT = "#,##0." + "#" * 340

# The SQLSTATE classes for unsupported features, cardinality, bad data, bad syntax, limits and raise_error.
_STATEMENT_ERROR = re.compile(r"SQLSTATE: (?:0A|21|22|42|54|P0)")
_ERROR_CONDITION = re.compile(r"\[([A-Z][A-Z0-9_.]+)\]")


def execute_replies(
    sql_executor: SqlExecutor,
    replies: DataFrame,
    seconds_per_family: float | None = None,
) -> DataFrame:
    """Return one row per reply with its ``outcome`` and, if answered, its row count, CSV preview and summary.

    Replies rejected by the guard are marked ``refused`` and those that cannot run are marked ``failed``,
    with the reason in ``summary``. Other replies are unaffected. There is no timeout by default;
    exceeding ``seconds_per_family``, if set, raises ``TimeoutError``.
    """
    spark = replies.sparkSession
    checked_replies = guard.with_verdict(replies)
    runnable = (
        checked_replies.where(F.col("verdict") == guard.OK)
        .select("sql_text")
        .distinct()
    )
    statements = stage(
        assign_query_families(runnable).sortWithinPartitions("kind", "template")
    )

    output_dir = create_scratch_folder(spark, "answers")

    def process_family(family: Row) -> None:
        members = statements.where(
            (F.col("kind") == family.kind) & (F.col("template") == family.template)
        )
        _write_answers(sql_executor, members, family, output_dir, seconds_per_family)

    for families in batched(
        statements.select("kind", "template").distinct().toLocalIterator(),
        _FAMILIES_PER_BATCH,
    ):
        map_concurrently(spark, process_family, families)
    answers = (
        spark.read.schema(_ANSWERS_DDL)
        .option("recursiveFileLookup", True)
        .parquet(output_dir)
    )

    is_refused = F.col("verdict") != guard.OK
    return lookup(checked_replies, answers, "sql_text", "left").select(
        "reply_id",
        "question",
        "sql_text",
        when(is_refused, REFUSED)
        .when(isnull("row_count"), FAILED)
        .otherwise(ANSWERED)
        .alias("outcome"),
        "row_count",
        "preview",
        when(is_refused, format_string("Not run: %s.", "verdict"))
        .otherwise(F.col("summary"))
        .alias("summary"),
    )


def _write_answers(
    sql_executor: SqlExecutor,
    members: DataFrame,
    family: Row,
    output_dir: str,
    timeout_seconds: float | None,
) -> None:
    """Run the given members of a query family and write their answers to a new subdirectory of ``output_dir``."""
    path = files.join(output_dir, uuid.uuid4().hex)
    try:
        answers = _summarise_results(
            members,
            run_query_family(sql_executor, members, family.kind, family.template),
        )
        with (
            nullcontext()
            if timeout_seconds is None
            else time_limit(members.sparkSession, timeout_seconds)
        ):
            answers.write.parquet(path)
    except (
        guard.RefusedStatementError,
        MissingRateError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        reason = _classify_statement_error(error)
        if reason is None:
            raise
        [(min_id, max_id)] = members.agg(
            F.min("statement_id"), F.max("statement_id")
        ).collect()
        if min_id == max_id or isinstance(
            error, (guard.RefusedStatementError, MissingRateError, AnalysisException)
        ):
            failures = members.select(
                "sql_text", lit(f"Could not run: {reason}.").alias("summary")
            )
            failures.write.mode("overwrite").parquet(path)
        else:
            # Bisect to isolate the failing statement, so one bad literal does not fail the whole family.
            in_first_half = F.col("statement_id") <= (min_id + max_id) // 2
            _write_answers(
                sql_executor,
                members.where(in_first_half),
                family,
                output_dir,
                timeout_seconds,
            )
            _write_answers(
                sql_executor,
                members.where(~in_first_half),
                family,
                output_dir,
                timeout_seconds,
            )


def _classify_statement_error(error: Exception) -> str | None:
    """Return the failure reason for a statement error, or ``None`` for a cluster or storage error."""
    if isinstance(error, guard.RefusedStatementError):
        return guard.BANNED
    if isinstance(error, MissingRateError):
        return str(error)
    message, *rest = _STATEMENT_ERROR.split(str(error), maxsplit=1)
    if not rest:
        return None
    # Spark wraps concurrent failures in an outer error condition; the last condition listed is the root cause.
    return ["ERROR", *_ERROR_CONDITION.findall(message)][-1]


def _summarise_results(members: DataFrame, results: DataFrame) -> DataFrame:
    """Return each statement's row count, CSV preview and a text summary of its first numeric column."""
    fields = results.schema.fields[2:]
    statement_id, position, *value_cols = [
        F.col(name) for name in rename_columns_by_position(results).columns
    ]
    numeric_cols = [
        (field.name, col)
        for field, col in zip(fields, value_cols)
        if isinstance(field.dataType, NumericType)
    ]
    metric_name, metric_col = (
        numeric_cols[0] if numeric_cols else ("", lit(None).cast("double"))
    )
    formatted = rename_columns_by_position(results).select(
        statement_id.alias("statement_id"),
        position.alias("position"),
        format_line(value_cols).alias("line"),
        metric_col.alias("figure"),
    )

    summaries = formatted.groupBy("statement_id").agg(
        count("*").alias("row_count"), _format_summary(metric_name).alias("summary")
    )
    previews = (
        get_top_n(formatted, PREVIEW_ROWS, ["position", "line"], within="statement_id")
        .groupBy("statement_id")
        .agg(sort_array(collect_list(struct("place", "line")))["line"].alias("lines"))
    )
    header = format_line([lit(field.name) for field in fields])
    return (
        members.join(summaries, "statement_id", "left")
        .join(previews, "statement_id", "left")
        .select(
            "sql_text",
            zeroifnull("row_count").alias("row_count"),
            concat_ws("\n", header, "lines").alias("preview"),
            coalesce("summary", lit("No rows.")).alias("summary"),
        )
    )


def _format_summary(metric_name: str) -> Column:
    """Build the summary text, with the exact min and max and the mean rounded to 12 significant digits."""
    rounded_mean = format_string(
        "%.11e", zeroifnull(avg(F.col("figure").cast("double")))
    ).cast("double")
    stats = F.min("figure"), F.max("figure"), rounded_mean
    low, high, mean = (
        call_function("format_number", stat, lit(_FULL_PRECISION_FORMAT))
        for stat in stats
    )
    row_count, name = count("*"), lit(metric_name)
    count_text = when(row_count == 1, "1 row").otherwise(
        format_string("%d rows", row_count)
    )
    return (
        when(count("figure") == 0, format_string("%s.", count_text))
        .when(
            F.min("figure") == F.max("figure"),
            format_string("%s; %s is %s.", count_text, name, low),
        )
        .otherwise(
            format_string(
                "%s; %s runs from %s to %s and averages %s.",
                count_text,
                name,
                low,
                high,
                mean,
            )
        )
    )
