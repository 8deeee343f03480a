"""Load CSV files into the typed star schema, enforcing its constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, isnull, lit, when

from settlebook.book import VALIDATED_MARKER, replace_trades
from settlebook.concurrency import map_concurrently, run_concurrently
from settlebook.operators.joins import fits_broadcast, lookup, sparse_lookup
from settlebook.operators.reshape import union_all
from settlebook.quality import records
from settlebook.schemas import DIMENSIONS, FOREIGN_KEYS, STAR, TRADES, Table
from settlebook.sources import files
from settlebook.sources.csv_files import read_lines
from settlebook.sources.scratch import checkpoint, stage, temporary_stages
from settlebook.sources.tables import read_table, replace_table

ORPHAN = "orphan"
DUPLICATE = "duplicate"
FAULTS = (
    records.BAD_SHAPE,
    records.BAD_VALUE,
    records.MISSING_VALUE,
    ORPHAN,
    DUPLICATE,
)

QUARANTINE_FOLDER = "quarantine"

# The longest key is 15 code points of up to four bytes, and a broadcast row adds at most 64 bytes.
_MAX_BYTES_PER_KEY = 124


@dataclass(frozen=True)
class _SourceRecords:
    """A table's raw ``lines``, its ``typed`` records with row-level validation faults, and the record ``count``."""

    table: Table
    lines: DataFrame
    typed: DataFrame
    count: int

    @property
    def bytes_of_keys(self) -> int:
        """Upper bound on the size of a DataFrame holding a key or line number and a flag for each record."""
        return self.count * _MAX_BYTES_PER_KEY


@dataclass(frozen=True)
class _ClassifiedRecords:
    """Source records split into accepted rows to load and rejected lines to quarantine."""

    records: _SourceRecords
    accepted: DataFrame
    refused: DataFrame


@temporary_stages()
def load_star(
    spark: SparkSession, source: str, destination: str, *, strict: bool = False
) -> DataFrame:
    """Overwrite the four tables under ``destination``, dimensions first, and reconcile their row counts.

    A record is rejected with the first of :data:`FAULTS` that applies, and its line is written to
    ``quarantine/<table>.parquet``. Valid records are deduplicated by key, keeping the earliest line.
    All four tables are validated before any is overwritten. If ``strict``, a rejected record raises
    ``BadRecordError`` at that point, leaving the previous load intact.

    Every output is fully overwritten, so the load is idempotent, even after an interrupted run.
    """

    def classify_dimensions() -> list[_ClassifiedRecords]:
        return map_concurrently(
            spark,
            lambda table: _classify_records(
                _read_source_records(spark, source, table), {}
            ),
            DIMENSIONS,
        )

    dimensions, trades = run_concurrently(
        spark, classify_dimensions, lambda: _read_source_records(spark, source, TRADES)
    )
    star = dict(zip(DIMENSIONS, dimensions))
    star[TRADES] = _classify_records(
        trades, {column: star[table] for column, table in FOREIGN_KEYS.items()}
    )

    def write_quarantine(table: Table) -> DataFrame:
        lines = replace_table(
            star[table].refused, files.join(destination, QUARANTINE_FOLDER), table.name
        )
        if strict:
            records.raise_on_first_rejected(lines, table)
        return lines

    def replace_dimension(table: Table) -> DataFrame:
        return replace_table(
            star[table].accepted.select(table.columns), destination, table.stored_as
        )

    def replace_tables() -> list[DataFrame]:
        loaded_dimensions = map_concurrently(spark, replace_dimension, DIMENSIONS)
        facts = star[TRADES].accepted.select(
            *TRADES.columns, col("line_id").alias("ingest_seq")
        )
        return [
            *loaded_dimensions,
            replace_trades(facts, destination, VALIDATED_MARKER).deliveries,
        ]

    steps = partial(map_concurrently, spark, write_quarantine, STAR), replace_tables
    quarantined, loaded = (
        [step() for step in steps] if strict else run_concurrently(spark, *steps)
    )
    return checkpoint(
        union_all(
            map(
                _reconcile, [star[table].records for table in STAR], loaded, quarantined
            )
        )
    )


def read_quarantine(spark: SparkSession, destination: str) -> DataFrame:
    """Read the lines rejected by the last load into ``destination``, across all four tables."""
    folder = files.join(destination, QUARANTINE_FOLDER)
    return union_all(
        read_table(spark, folder, table.name, records.QUARANTINE_DDL).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in STAR
    )


def _read_source_records(
    spark: SparkSession, source: str, table: Table
) -> _SourceRecords:
    lines = read_lines(spark, source, table)
    metrics = Observation()
    typed = records.validate_records(lines, table).select(
        "line_id", "fault", *table.columns
    )
    staged = stage(
        typed.observe(metrics, F.count("*").alias("records")), compression="zstd"
    )
    return _SourceRecords(table, lines, staged, metrics.get["records"])


def _classify_records(
    read: _SourceRecords, foreign_keys: Mapping[str, _ClassifiedRecords]
) -> _ClassifiedRecords:
    """Split source records into accepted rows and rejected lines.

    Only the rejected line ids and faults are checkpointed. Their raw text is looked up from the source.
    """
    invalid = read.typed.where("fault IS NOT NULL").select("line_id", "fault")
    rejected = checkpoint(invalid.union(_find_key_violations(read, foreign_keys)))
    accepted = sparse_lookup(
        read.typed, rejected, "line_id", "left_anti", at_most_bytes=read.bytes_of_keys
    )
    rejected_lines = sparse_lookup(
        read.lines, rejected, "line_id", at_most_bytes=read.bytes_of_keys
    )
    return _ClassifiedRecords(
        read, accepted, rejected_lines.select(*records.QUARANTINE_COLUMNS)
    )


def _find_key_violations(
    read: _SourceRecords, foreign_keys: Mapping[str, _ClassifiedRecords]
) -> DataFrame:
    """Return the ``line_id`` and ``fault`` of orphan and duplicate records, using only key columns to find them."""
    valid_df = read.typed.where("fault IS NULL")
    key = read.table.key
    candidates = valid_df.select(
        "line_id", key, *foreign_keys, lit(False).alias("is_orphan")
    )
    for column, dimension in foreign_keys.items():
        candidates = _mark_orphans(candidates, valid_df, column, dimension)

    # Orphans are not loaded, so exclude them from duplicate detection.
    per_key = candidates.where("NOT is_orphan").groupBy(key)
    duplicates = (
        per_key.agg(F.min("line_id").alias("first"), F.count("*").alias("uses"))
        .where("uses > 1")
        .drop("uses")
    )
    flagged = lookup(
        candidates, checkpoint(duplicates), key, "left", valid_df, read.bytes_of_keys
    )
    fault = when(col("is_orphan"), ORPHAN).when(
        col("line_id") > col("first"), DUPLICATE
    )
    return flagged.select("line_id", fault.alias("fault")).where("fault IS NOT NULL")


def _mark_orphans(
    candidates: DataFrame,
    valid_df: DataFrame,
    column: str,
    dimension: _ClassifiedRecords,
) -> DataFrame:
    """Set ``is_orphan`` where the foreign key ``column`` has no match in the dimension.

    A dimension too large to broadcast is joined to the distinct key values to avoid shuffling the records.
    """
    dimension_keys = dimension.accepted.selectExpr(
        f"{dimension.records.table.key} AS {column}", "true AS is_listed"
    )
    if fits_broadcast(dimension_keys, dimension.records.bytes_of_keys):
        joined = candidates.join(broadcast(dimension_keys), column, "left")
        is_unmatched = isnull("is_listed")
    else:
        unmatched_keys = checkpoint(
            valid_df.select(column).distinct().join(dimension_keys, column, "left_anti")
        )
        joined = lookup(
            candidates,
            unmatched_keys.withColumn("is_listed", lit(True)),
            column,
            "left",
            valid_df,
        )
        is_unmatched = isnull(column) | isnotnull("is_listed")
    return joined.withColumn("is_orphan", col("is_orphan") | is_unmatched).drop(
        "is_listed"
    )


def _reconcile(
    read: _SourceRecords, loaded: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Reconcile the source record count with the rows actually loaded and quarantined."""
    outcomes = loaded.select(lit("loaded_rows").alias("outcome")).union(
        quarantined.select("fault")
    )
    counts = outcomes.selectExpr(
        f"'{read.table.name}' AS table_name",
        f"{read.count}L AS source_records",
        *[
            f"count_if(outcome = '{outcome}') AS {outcome}"
            for outcome in ("loaded_rows", *FAULTS)
        ],
    )
    return with_reconciliation_status(counts)


def with_reconciliation_status(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "status", expr("IF(loaded_rows = source_records, 'OK', 'MISMATCH')")
    )
