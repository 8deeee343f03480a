"""Run jobs over newly landed files in micro-batches.

These jobs use neither watermarks nor Spark's state store. A trade can be redelivered months later, so
a watermark would drop rows that a full rerun includes, and unbounded state would hold the whole book
on the executors. The jobs persist their state in Parquet tables instead.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from settlebook.schemas import DELIVERIES_DDL, TRADES
from settlebook.sources import files
from settlebook.sources.tables import stream_table, table_path


class BatchJob(Protocol):
    """A micro-batch job that reads the ``inputs`` columns and stores its tables and checkpoint in its own ``folder``.

    ``apply`` must be idempotent: after a restart, Spark can replay the last batch with the same batch ID.
    """

    folder: str
    inputs: list[str]

    def apply(self, batch: DataFrame, batch_id: int) -> None: ...


def stream_deliveries(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a book's ``trades`` table as a file stream."""
    return stream_table(
        spark, table_path(data_dir, TRADES.stored_as), DELIVERIES_DDL, files_per_batch
    )


def run_stream(
    stream: DataFrame, job: BatchJob, poll_interval: str | None = None
) -> None:
    """Run the job on all unprocessed files and return, or keep polling if ``poll_interval`` is set."""
    trigger = (
        {"processingTime": poll_interval} if poll_interval else {"availableNow": True}
    )
    writer = (
        stream.select(job.inputs).writeStream.foreachBatch(job.apply).trigger(**trigger)
    )
    query = writer.option(
        "checkpointLocation", files.join(job.folder, "checkpoint")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
