"""Schemas and readers for corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from settlebook.sources.tables import read_table

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
BENCHMARK = "item_id long, text string"
CONVERSATIONS = "conv_id long, turn long, role string, text string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", DOCUMENTS)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary quality and toxicity labels, which cover a subset of the documents."""
    return read_table(spark, data_dir, "labels", LABELS)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data."""
    return read_table(spark, data_dir, "benchmark", BENCHMARK)


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conversations", CONVERSATIONS)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold out of ``n_folds``, for deterministic holdout splits."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold
