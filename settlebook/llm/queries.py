"""Queries that run each corpus operator on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from settlebook.llm import katz, secret_scan, sharding, toxicity
from settlebook.llm.decontamination import find_leaks
from settlebook.llm.frames import staged_result
from settlebook.llm.language import fit_languages, identify_languages
from settlebook.llm.minhash import MinHash
from settlebook.llm.near_duplicates import near_duplicate_groups
from settlebook.llm.packing import pack
from settlebook.llm.quality import evaluate_quality
from settlebook.llm.tables import in_fold, read_benchmark, read_documents, read_labels
from settlebook.llm.tokens import tokenize_documents


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum coverage, and leaked benchmark items with matching tiles."""
    return find_leaks(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("coverage"),
        to_json("leaks").alias("leaks"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_size: int = 2
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return near_duplicate_groups(read_documents(spark, data_dir), MinHash(shingle_size))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token IDs."""
    chunks = tokenize_documents(read_documents(spark, data_dir), tokenizer_path)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    packed_df = pack(chunks.withColumn("ids_crc32", crc32("ids")).select(columns))
    return packed_df.select(*columns, "sequence_id", "offset")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans for each document, plus counts and a digest of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return secret_scan.scan_secrets(
        read_documents(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum, and its assignment if one shard is added."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(records, shards).select(
        *records.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.compute_shard_id(col("doc_id"), shards + 1).alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four of five label folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = toxicity.fit_toxicity(docs, read_labels(spark, data_dir).where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


@staged_result
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on six of seven folds."""
    held_out = in_fold(2, 7)
    model, scores = katz.fit_and_score(read_documents(spark, data_dir), ~held_out)
    train_tokens = lit(model.discounts.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the heuristic and outlier filters."""
    return evaluate_quality(read_documents(spark, data_dir)).drop(
        "n_lines", "n_letters", "n_capitals"
    )


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language spans with profiles trained on four of five folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    return identify_languages(docs, fit_languages(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        to_json("lang_spans").alias("spans"),
    )
