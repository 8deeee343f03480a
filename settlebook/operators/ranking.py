"""Global ranks and row numbers that avoid shuffling the table into a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
)
from pyspark.sql.window import WindowSpec

from settlebook.functions.numbers import log_scale_bucket
from settlebook.sources.scratch import checkpoint, stage

_RANK_CELLS_PER_LOG_UNIT = 64

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def with_descending_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a rank equal to 1 plus the number of rows with a higher decimal ``value_col``. Nulls rank last.

    Distinct values are ranked, so ties collapse to one row. Values are bucketed into logarithmic cells,
    and the rank combines the row count of higher cells with that of higher values in the same cell.
    Only the cell totals, always fewer than 12,000, are processed in a single task and broadcast.

    Evaluation is lazy, so the result can define a view. ``df`` is referenced twice; checkpoint it
    first if it is expensive to compute.
    """
    value_counts = df.groupBy(col(value_col).alias("_level")).agg(
        count("*").alias("_size")
    )
    cell = log_scale_bucket(col("_level").cast("double"), _RANK_CELLS_PER_LOG_UNIT)
    value_counts = value_counts.withColumn("_cell", coalesce(cell, lit(-(2**30))))

    cells = value_counts.groupBy("_cell").agg(F.sum("_size").alias("_size"))
    cells = cells.select(
        "_cell",
        sum_preceding("_size", Window.orderBy(desc("_cell"))).alias("_in_higher_cells"),
    )

    higher_in_cell = sum_preceding(
        "_size", Window.partitionBy("_cell").orderBy(desc("_level"))
    )
    ranks = value_counts.join(broadcast(cells), "_cell").select(
        "_level", (col("_in_higher_cells") + higher_in_cell + 1).alias(output_col)
    )
    return df.join(ranks, col(value_col).eqNullSafe(col("_level"))).drop("_level")


def with_global_row_number(
    df: DataFrame, order_by: list[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must uniquely identify each row.

    Rows are range-partitioned, sorted, numbered within each partition and materialized so that a
    recomputed task cannot renumber them. One offset per partition is then broadcast and added.
    """
    numbered = stage(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    numbered = numbered.withColumn("_part", shiftright("_id", _ROW_INDEX_BITS))
    row_counts = numbered.groupBy("_part").count()
    offsets = checkpoint(
        row_counts.select(
            "_part", sum_preceding("count", Window.orderBy("_part")).alias("_offset")
        )
    )
    row_number = col("_offset") + col("_id").bitwiseAND(2**_ROW_INDEX_BITS - 1) + 1
    return numbered.join(broadcast(offsets), "_part").select(
        *df.columns, row_number.alias(output_col)
    )


def get_top_n(
    df: DataFrame, n: int, order_by: list[Column | str], within: str | None = None
) -> DataFrame:
    """Return the top ``n`` rows, overall or per group, numbered in a leading ``place`` column.

    Each input task keeps only its local top rows before the shuffle.
    """
    if within is None:
        return (
            df.orderBy(*order_by)
            .limit(n)
            .select(F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
        )
    row_number = F.row_number().over(Window.partitionBy(within).orderBy(*order_by))
    return df.select(row_number.alias("place"), "*").where(col("place") <= n)


def sum_preceding(value_col: str, window: WindowSpec) -> Column:
    """Sum ``value_col`` over the preceding rows of an ordered window, returning 0 for the first row."""
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(value_col)
