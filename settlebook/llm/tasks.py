"""Run NumPy and Arrow code inside Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from settlebook.llm.arrays import run_bounds, slice_by_budget
from settlebook.sources import files
from settlebook.sources.scratch import create_scratch_folder

SLICE_BYTES = 2 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of at most ``slice_bytes``. An oversized text gets its own slice."""
    return slice_by_budget(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of up to ``max_bytes`` of ``text``, as split by :func:`iter_text_slices`."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        *full_batches, remainder = (
            combined[row_slice]
            for row_slice in iter_text_slices(combined["text"], max_bytes)
        )
        yield from full_batches
        pending = [remainder]
    yield from pending


def sanitize_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced, since Arrow rejects them."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def apply_text_udf(
    docs: DataFrame,
    func: Callable[..., pa.Array],
    return_type: str,
    *state_factories: Callable[[], object],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, treating null as empty. Other columns never leave the JVM.

    Each of ``state_factories`` is called once per task to create an extra argument for ``func``, such as a cache.
    """
    _configure_session(docs.sparkSession)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        state = []
        for texts in batches:
            state = state or [factory() for factory in state_factories]
            chunks = (
                texts[row_slice].fill_null("")
                for row_slice in iter_text_slices(texts, slice_bytes)
            )
            yield pa.concat_arrays([func(chunk, *state) for chunk in chunks])

    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _release_memory_on_exit():
            yield from process_batches(batches)

    return arrow_udf(text_udf, return_type)(sanitize_utf8_text())


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    _configure_session(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _release_memory_on_exit():
            yield from func(batches)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    _configure_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def map_groups_batched(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but batch small groups to reduce per-call overhead. Key columns must not be null.

    ``func`` receives a table of complete, contiguous groups and their boundary offsets.
    """

    def find_group_bounds(table: pa.Table) -> np.ndarray:
        return run_bounds(*(table[key].to_numpy() for key in keys))

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            group_starts = find_group_bounds(table)[:-1]
            if len(group_starts) > 1:
                yield from func(table[: group_starts[-1]], group_starts).to_batches()
            pending = table[group_starts[-1] :].to_batches()
        if pending:
            table = pa.Table.from_batches(pending)
            yield from func(table, find_group_bounds(table)).to_batches()

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )


def record(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Share one allocator between Arrow and NumPy, and release unused memory on exit because workers are reused."""
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        previous_pool.release_unused()
        system_pool.release_unused()


def _configure_session(spark: SparkSession) -> None:
    """Set the Arrow batch size, if unset, to about one slice instead of Spark's 64 MB, and distribute the library."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES * 15 // 16))
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """When running from source, zip this package and ship it to executors through the shared scratch directory."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source_file.relative_to(package_dir.parent)),
                source_file.read_bytes(),
            )
    scratch_dir = create_scratch_folder(spark, package_dir.name)
    zip_path = files.join(scratch_dir, f"{scratch_dir.rpartition('/')[2]}.zip")
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _contexts_with_library.add(sc)
