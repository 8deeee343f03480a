"""Intermediate results on shared storage, where they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from settlebook.sources import files

_stages_to_remove: ContextVar[list[files.TemporaryFolder] | None] = ContextVar(
    "stages_to_remove", default=None
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    return files.TemporaryFolder(spark, _shared_folder(spark), purpose).path


def new_persistent_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir`` for output to inspect after the application exits."""
    return files.join(_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a large DataFrame as Parquet, so later scans read only the columns they need.

    The files are deleted when the enclosing :func:`temporary_stages` block ends, or otherwise on application exit.
    """
    spark = rows.sparkSession
    folder = files.TemporaryFolder(spark, _shared_folder(spark), "stage")
    if (to_remove := _stages_to_remove.get()) is not None:
        to_remove.append(folder)

    path = files.join(folder.path, "rows")
    # Amount columns have high cardinality, so dictionary encoding only slows the write.
    amount_columns = [
        name for name, dtype in rows.dtypes if dtype.startswith("decimal(18")
    ]
    writer = rows.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in amount_columns}
    )
    writer.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete data staged in a block or decorated function on exit. Results must be written before then."""
    folders: list[files.TemporaryFolder] = []
    token = _stages_to_remove.set(folders)
    try:
        yield
    finally:
        _stages_to_remove.reset(token)
        for folder in folders:
            folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregate, truncating its lineage to avoid recomputation."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver process, as they do under ``local[n]``."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="settlebook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
