"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the corpus directory. Its result is checkpointed
as Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor never recomputes an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from settlebook.llm.decontamination import drop_contaminated
from settlebook.llm.frames import staged_result
from settlebook.llm.near_duplicates import drop_near_duplicates
from settlebook.llm.packing import pack
from settlebook.llm.secret_scan import redact_secrets
from settlebook.llm.tables import in_fold, read_benchmark, read_documents, read_labels
from settlebook.llm.tokens import tokenize_documents
from settlebook.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier fit on the corpus labels, with 20% held out for evaluation."""
    train_labels = read_labels(spark, sf_dir).where(~in_fold(0, 5))
    return drop_toxic(docs, fit_toxicity(read_documents(spark, sf_dir), train_labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (linked by similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and sequence position. ``packing.assemble_sequences`` builds the sequences."""
    return pack(tokenize_documents(docs.select("doc_id", "text")))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each checkpoint is deleted once the next one is written."""

    @staged_result
    def run_stages(num_stages: int) -> DataFrame:
        _, apply_stage = STAGES[num_stages - 1]
        return apply_stage(
            spark,
            (
                run_stages(num_stages - 1)
                if num_stages > 1
                else read_documents(spark, sf_dir)
            ),
            sf_dir,
        )

    return run_stages(len(STAGES))
