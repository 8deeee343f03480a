"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from settlebook.functions.columns import unique_column_name
from settlebook.llm.expressions import hash_to_unit_interval
from settlebook.operators.dedupe import keep_first_per_key
from settlebook.operators.ranking import sum_preceding
from settlebook.sources import scratch

MAX_LABELS = 256

_BUCKETS_PER_PARTITION = 4
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def quoted_column_names(rows: DataFrame) -> list[str]:
    """Return the column names, backtick-quoted so that special characters are treated literally."""
    return [f"`{name.replace('`', '``')}`" for name in rows.columns]


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = unique_column_name(rows, "record")
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {field: col(temp_col)[field] for field in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage and let Spark clean up the now-unneeded shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch.stage(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def staged_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to stage its result and then delete its intermediate staged data."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch.temporary_stages():
            return caller_context.run(stage, job(*args, **kwargs))

    return wrapper


def stage_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Stage a DataFrame and observe an aggregate metric during the write. A null metric is returned as 0."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, metric.alias("value")))
    return staged_df, observation.get.get("value") or 0


def with_group_row_number(
    rows: DataFrame, group_col: str, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, ordered by a hash of ``keys``.

    Each group is bucketed by hash range. Rows are numbered within their bucket and offset by the row count of
    preceding buckets, so no task has to process a whole group. The result is independent of the bucket count.
    Rows with equal keys get adjacent numbers. ``rows`` is scanned twice, once for only the group and key columns.
    """
    bucket_col = unique_column_name(rows, "cell")
    offset_col = unique_column_name(rows, "rows_before")
    num_buckets = _BUCKETS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    unit_hash = hash_to_unit_interval(xxhash64(*keys))
    bucketed_df = rows.withColumn(bucket_col, floor(unit_hash * num_buckets))

    counts_df = bucketed_df.groupBy(group_col, bucket_col).agg(
        F.count("*").alias(offset_col)
    )
    offsets_df = counts_df.withColumn(
        offset_col,
        sum_preceding(offset_col, Window.partitionBy(group_col).orderBy(bucket_col)),
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(group_col, bucket_col).orderBy(unit_hash, *keys)
    )
    numbered_df = bucketed_df.join(offsets_df, [group_col, bucket_col]).withColumn(
        output_col, col(offset_col) + bucket_row_number - 1
    )
    return numbered_df.select(*quoted_column_names(rows.drop(output_col)), output_col)


def sample_by_label(
    docs: DataFrame, labels: DataFrame, rows_per_label: int, bytes_per_label: int
) -> DataFrame:
    """Return a deterministic stratified sample (``doc_id``, ``label``, ``text``) for training a classifier.

    ``labels`` has ``doc_id`` and ``label``. Each label gets at most ``rows_per_label`` untruncated texts totaling
    at most ``bytes_per_label``. Null ids, labels and texts are skipped; duplicate ids count once, with their
    maximum label. Ids are sampled first, so only sampled texts are shuffled. Texts larger than 1/16 of the byte
    budget are ordered after all shorter ones, so that a single long document cannot displace them.
    """
    labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    label_counts = labels.groupBy("label").count().take(MAX_LABELS + 1)
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"A classifier takes at most {MAX_LABELS} different labels.")

    unit_hash = hash_to_unit_interval(xxhash64("doc_id"))
    sample_window = Window.partitionBy("label").orderBy(unit_hash, "doc_id")
    fractions = [
        when(col("label") == label, 2 * rows_per_label / count)
        for label, count in label_counts
    ]
    sampled_df = labels.where(unit_hash <= coalesce(*fractions, lit(0.0)))
    sampled_df = sampled_df.withColumn("place", row_number().over(sample_window)).where(
        col("place") <= rows_per_label
    )

    texts_df = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    texts_df = keep_first_per_key(
        texts_df.where(octet_length("text") <= bytes_per_label), ["doc_id"], "text"
    )
    text_bytes = octet_length("text")
    budget_window = Window.partitionBy("label").orderBy(
        when(text_bytes > bytes_per_label / 16, text_bytes), "place"
    )
    texts_df = texts_df.withColumn(
        "bytes_so_far", F.sum(text_bytes).over(budget_window)
    )
    return texts_df.where(col("bytes_so_far") <= bytes_per_label).select(
        "doc_id", "label", "text"
    )
