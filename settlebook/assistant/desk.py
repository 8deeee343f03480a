"""Validate and run ad hoc SQL against a book's tables, views and KPI tables."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from settlebook.assistant import guard
from settlebook.book import Book
from settlebook.functions.csv_text import format_line
from settlebook.kpi.cleaning import MissingRateError
from settlebook.kpi.tables import KPI_TABLE_DDL, book_figures, read_kpi_tables
from settlebook.schemas import STAR, TRADES
from settlebook.sources.scratch import stage
from settlebook.views import catalog

PREVIEW_ROWS = 30
RELATIONS = (*catalog.BASE_TABLES, *catalog.VIEWS, *KPI_TABLE_DDL)

# In Spark SQL a plain SELECT can call JVM methods, pipe rows through a command, read files by path
# and expand environment variables. The first two are rejected and the last two are disabled via config.
_CODE_EXECUTION_PATTERN = re.compile(
    r"\b((try_)?reflect|java_method|identifier)\W*\(|using[^\w(]*''", re.IGNORECASE
)
# Match quoted identifiers, raw strings and string literals as Spark does. A nested quote does not start a new token.
_QUOTED_TEXT_PATTERN = re.compile(
    r"""(`[^`]*`)|\br'[^']*'|\br"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\"""",
    re.I | re.S | re.A,
)
_DISABLED_SETTINGS = ("spark.sql.runSQLOnFiles", "spark.sql.variable.substitute")
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class QueryResult:
    """A statement's full result and a CSV preview of its first rows."""

    result: DataFrame
    preview: DataFrame


class SqlExecutor:
    """Runs SELECT statements, loading only the tables and views that each one references.

    KPI tables are computed on first use, unless the book has precomputed ones.
    With ``reuse``, trades and views are also materialised on first use, which helps when running many statements.
    """

    def __init__(self, book: Book, *, reuse: bool = False) -> None:
        self.book = book
        self._reuse = reuse
        self._lock = threading.Lock()
        self._relations: dict[str, DataFrame] = {}
        self._missing_rate: MissingRateError | None = None

    def ask(self, statement: str) -> QueryResult:
        result = self.select(statement)
        return QueryResult(result, preview(result))

    def select(self, statement: str) -> DataFrame:
        """Return the statement's lazy result. If rejected, raise ``RefusedStatementError`` before reading data."""
        verdict = guard.get_verdict(statement.strip())
        if verdict == guard.OK and _can_execute_code(statement):
            verdict = guard.BANNED
        if verdict != guard.OK:
            raise guard.RefusedStatementError(
                f"Only a single read-only SELECT may run ({verdict})."
            )

        tokens = set(re.findall(r"\w+", statement.lower()))
        with self._lock:
            referenced_tables = {
                name: self._relation(name) for name in RELATIONS if name in tokens
            }
        return _analyse_statement(self.book.spark, statement, referenced_tables)

    def describe(self) -> str:
        """Return the schema of each table and view, one per line, for a user or model writing SQL."""
        trades = self.book.trades.select(TRADES.columns)
        lines = [f"{name} ({columns})" for name, columns in KPI_TABLE_DDL.items()]
        for name in (*catalog.VIEWS, *(table.name for table in STAR)):
            lines.append(
                f"{name} ({', '.join(map(' '.join, catalog.build_relation(name, self.book, trades).dtypes))})"
            )
        return "\n".join(lines)

    def _relation(self, name: str) -> DataFrame:
        if name not in self._relations:
            is_kpi = name in KPI_TABLE_DDL
            df = (
                self._kpi_tables[name]
                if is_kpi
                else catalog.build_relation(name, self.book, self._trades)
            )
            is_computed = name in catalog.VIEWS or (is_kpi and not self.book.kpi_dir)
            self._relations[name] = stage(df) if self._reuse and is_computed else df
        return self._relations[name]

    @cached_property
    def _trades(self) -> DataFrame:
        return (
            self.book.stored_trades()
            if self._reuse
            else self.book.trades.select(TRADES.columns)
        )

    @cached_property
    def _kpi_tables(self) -> dict[str, DataFrame]:
        """Load or compute the KPI tables.

        A ``MissingRateError`` is cached so that later queries fail fast without cleaning the book again.
        """
        if self.book.kpi_dir:
            return read_kpi_tables(self.book.spark, self.book.kpi_dir)
        if self._missing_rate is None:
            try:
                return book_figures(self.book).tables()
            except MissingRateError as error:
                self._missing_rate = error
        raise self._missing_rate


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the header (``line_no`` 0) and the first ``num_rows`` rows as CSV lines, preserving row order."""
    header = df.sparkSession.range(1).select(
        lit(0).alias("line_no"),
        format_line([lit(name) for name in df.columns]).alias("csv_line"),
    )
    head = head_with_row_numbers(df, num_rows)
    return header.union(
        head.select("row_no", format_line([col(name) for name in head.columns[1:]]))
    )


def head_with_row_numbers(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows in order, with a 1-based ``row_no`` followed by positional columns."""
    head = rename_columns_by_position(df).limit(num_rows).coalesce(1)
    return head.select(
        (monotonically_increasing_id() + 1).cast("int").alias("row_no"), "*"
    )


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``c0``, ``c1``, etc., since user-supplied names may repeat or contain special characters."""
    return df.toDF(*[f"c{position}" for position in range(len(df.columns))])


def _can_execute_code(statement: str) -> bool:
    """Check for SQL constructs that can execute code, ignoring the contents of string literals."""
    return bool(
        _CODE_EXECUTION_PATTERN.search(
            _QUOTED_TEXT_PATTERN.sub(lambda match: match[1] or "''", statement)
        )
    )


def _analyse_statement(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Resolve a statement against ``tables``, leaving the session's temp views and config unchanged."""
    with _SETTINGS_LOCK, ExitStack() as cleanup:
        for setting in _DISABLED_SETTINGS:
            cleanup.callback(spark.conf.set, setting, spark.conf.get(setting))
            spark.conf.set(setting, "false")

        ctes = []
        for name, df in tables.items():
            view_name = f"{name}_{uuid.uuid4().hex}"
            df.createTempView(view_name)
            cleanup.callback(spark.catalog.dropTempView, view_name)
            ctes.append(f"{name} AS (SELECT * FROM {view_name})")
        return spark.sql(f"WITH {', '.join(ctes)}\n{statement}" if ctes else statement)
