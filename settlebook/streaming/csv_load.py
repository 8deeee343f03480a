"""Load trade CSV files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, when

from settlebook.concurrency import map_concurrently
from settlebook.functions.numbers import money_sum
from settlebook.quality import records
from settlebook.schemas import CSV_LINES_DDL, TRADES
from settlebook.sources import files
from settlebook.sources.csv_files import (
    landed_lines_path,
    number_lines,
    with_file_split,
)
from settlebook.sources.scratch import stage, temporary_stages
from settlebook.sources.tables import file_stream_reader, stream_table

_OUTPUT_DDL = {
    "trades": f"{TRADES.ddl}, file_name string, line_no bigint",
    "quarantine": records.QUARANTINE_DDL,
    "source_counts": "file_name string, source_records bigint",
}


def stream_trade_lines(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from ``trades_csv.parquet``, falling back to the CSV files in the ``trades`` folder."""
    landed_path = landed_lines_path(source, TRADES)
    if files.exists(spark, landed_path):
        return stream_table(spark, landed_path, CSV_LINES_DDL, files_per_batch)
    reader = file_stream_reader(spark, files_per_batch)
    return with_file_split(
        reader.text(files.join(source, TRADES.name), recursiveFileLookup=True)
    )


class CsvLoad:
    """Appends valid records to ``trades`` and invalid ones to ``quarantine``. Keys are not validated.

    Each batch overwrites its own ``batch=<id>`` partition of every output, so retries are idempotent.
    """

    def __init__(self, spark: SparkSession, source: str, destination: str) -> None:
        self.spark = spark
        self.source = source
        self.folder = files.join(destination, "csv_load")
        self.inputs = ["*"]

    @temporary_stages()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = (
            batch_df
            if "line_no" in batch_df.columns
            else number_lines(batch_df, self.source)
        )
        validated_df = records.validate_records(lines_df, TRADES)
        validated_df = stage(
            validated_df.withColumn("line", when(isnotnull("fault"), col("line")))
        )
        outputs = {
            "trades": validated_df.where("fault IS NULL").select(
                *TRADES.columns, "file_name", "line_no"
            ),
            "quarantine": validated_df.where("fault IS NOT NULL").select(
                *records.QUARANTINE_COLUMNS
            ),
            "source_counts": lines_df.groupBy("file_name").agg(
                count_if(records.is_record()).alias("source_records")
            ),
        }

        def write_output(name: str) -> None:
            outputs[name].write.mode("overwrite").parquet(
                files.join(self.folder, name, f"batch={batch_id}")
            )

        map_concurrently(self.spark, write_output, outputs)

    def read(self, name: str) -> DataFrame:
        """Read all batches of ``trades``, ``quarantine`` or ``source_counts``."""
        batch_paths = files.glob_paths(
            self.spark, files.join(self.folder, name, "batch=*")
        )
        return self.spark.read.schema(_OUTPUT_DDL[name]).parquet(*batch_paths)

    def reconciliation(self) -> DataFrame:
        """Reconcile source and output counts per file, with the accepted rows' date range and control total."""
        valid_df = self.read("trades").select("file_name", "trade_date", "trade_value")
        output_df = valid_df.unionByName(
            self.read("quarantine").select("file_name", "fault"),
            allowMissingColumns=True,
        )
        per_file_df = (
            output_df.unionByName(self.read("source_counts"), allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                F.sum("source_records").alias("source_records"),
                count("trade_date").alias("accepted_rows"),
                count("fault").alias("quarantined_rows"),
                F.min("trade_date").alias("first_trade_date"),
                F.max("trade_date").alias("last_trade_date"),
                money_sum("trade_value").alias("control_total"),
            )
        )
        return per_file_df.withColumn(
            "status", expr("IF(quarantined_rows = 0, 'OK', 'MISMATCH')")
        )
