"""Exact medians of decimal columns of any size.

Spark's built-in ``median`` collects every distinct value in one task. Here each pass builds a
histogram with a bounded number of cells (buckets), finds the cell containing the median, and refines
only that cell on the next pass. Small values get one cell each, so minutes and fees need one pass
and trade values usually two; each further pass narrows the range by a factor of about 100,000.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Context, Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from settlebook.functions.numbers import log_scale_bucket
from settlebook.operators.reshape import union_all

_EXACT_BELOW = 2**14
_CELLS_PER_LOG_UNIT = 256
_CELLS_WITHIN_RANGE = 2**17
_NULL_CELL = 2**30
_HIGH_PRECISION_CONTEXT = Context(prec=80)


@dataclass(frozen=True)
class Median:
    """A column's median (``None`` if it has no non-null values) with its non-null and null counts."""

    value: Decimal | None = None
    present: int = 0
    missing: int = 0


def exact_medians(
    rows: DataFrame, columns: Sequence[str], histogram: DataFrame | None = None
) -> dict[str, Median]:
    """Compute each column's median. For an even count, this is the unrounded mean of the two middle values.

    ``rows`` is scanned once per pass, so it should be materialized. Pass a precomputed ``histogram``
    from :func:`merge_histogram_entries` to skip the first scan. Its counts must be exact, but its
    ``low`` and ``high`` bounds may come from values that have since been removed from the cell.
    """
    medians = dict.fromkeys(columns, Median())
    has_exact_bounds = histogram is None
    if histogram is None and columns:
        histogram = merge_histogram_entries(build_histogram_entries(rows, columns))
    while histogram is not None:
        refinements = []
        for stats in _find_median_cells(histogram):
            name = columns[stats.column_no]
            if stats.low == stats.high or (stats.cells == 2 and has_exact_bounds):
                value = (
                    _HIGH_PRECISION_CONTEXT.divide(
                        _HIGH_PRECISION_CONTEXT.add(*stats.inner_ends), 2
                    )
                    if stats.cells
                    else None
                )
                medians[name] = Median(value, stats.present, stats.missing)
            else:
                refinements.append(_refine_median_cell(rows, name, stats))
        histogram = (
            merge_histogram_entries(union_all(refinements)) if refinements else None
        )
        has_exact_bounds = True
    return medians


def build_histogram_entries(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one histogram entry per value: ``column_no``, ``cell``, ``size``, ``low`` and ``high``."""
    values = rows.select(posexplode(array(*columns)).alias("column_no", "value"))
    unscaled_value = (
        col("value").cast("double") * 10 ** values.schema["value"].dataType.scale
    )
    cell = log_scale_bucket(col("digits"), _CELLS_PER_LOG_UNIT, _EXACT_BELOW)
    return _select_entries(
        values.withColumn("digits", unscaled_value), col("column_no"), cell, "value"
    )


def merge_histogram_entries(entries: DataFrame) -> DataFrame:
    """Aggregate :func:`build_histogram_entries` output by cell. Nulls share one cell, whose ``low`` is null."""
    return entries.groupBy("column_no", "cell").agg(
        F.sum("size").alias("size"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )


def _select_entries(
    rows: DataFrame, column_no: Column, cell: Column, value_col: str
) -> DataFrame:
    cell = coalesce(cell, lit(_NULL_CELL))
    return rows.select(column_no, cell, lit(1), value_col, value_col).toDF(
        "column_no", "cell", "size", "low", "high"
    )


def _refine_median_cell(rows: DataFrame, value_col: str, stats: Row) -> DataFrame:
    """Split the median cell into finer equal-width cells, keeping only counts for the values outside it."""
    in_range = rows.where(col(value_col).between(stats.low, stats.high))
    cell = (col(value_col) - stats.low).cast("double") * (
        _CELLS_WITHIN_RANGE / float(stats.high - stats.low)
    )
    outer_cells = [
        (-1, stats.below, stats.low),
        (_CELLS_WITHIN_RANGE + 1, stats.above, stats.high),
        (_NULL_CELL, stats.missing, None),
    ]
    summaries = [
        struct(*map(lit, (stats.column_no, idx, size, value, value)))
        for idx, size, value in outer_cells
    ]
    outer_entries = rows.sparkSession.range(1, numPartitions=1).select(
        inline(array(*summaries))
    )
    return _select_entries(
        in_range, lit(stats.column_no), cell.cast("int"), value_col
    ).union(outer_entries)


def _find_median_cells(histogram: DataFrame) -> list[Row]:
    """Return one row per column with the bounds of its one or two median cells and the counts below and above.

    ``low`` and ``high`` are the outer bounds. With two cells, ``inner_ends`` holds the two middle
    values: the maximum of the lower cell and the minimum of the upper one.
    """
    window_prefix = (
        "PARTITION BY column_no ORDER BY cell ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    cumulative_counts = histogram.withColumn(
        "values", expr("IF(low IS NULL, 0, size)")
    ).selectExpr(
        "*",
        f"sum(values) OVER ({window_prefix} CURRENT ROW) AS through",
        f"sum(values) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS present",
    )
    median_filter = "FILTER (WHERE values > 0 AND present BETWEEN 2 * (through - values) AND 2 * through)"
    median_cells = cumulative_counts.groupBy("column_no").agg(
        expr(f"count(*) {median_filter} AS cells"),
        expr(f"min(low) {median_filter} AS low"),
        expr(f"max(high) {median_filter} AS high"),
        expr(
            f"array(min(high) {median_filter}, max(low) {median_filter}) AS inner_ends"
        ),
        expr(f"min(through - values) {median_filter} AS below"),
        expr(f"min(present - through) {median_filter} AS above"),
        expr("sum(values) AS present"),
        expr("sum(size - values) AS missing"),
    )
    return median_cells.collect()
