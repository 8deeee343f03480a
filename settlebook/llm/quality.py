"""Filter out documents that are statistical outliers for their language and source.

Two heuristic filters run first: minimum word count and maximum word repetition. A baseline is then fitted on the
remaining documents with a robust estimator, so low-quality text does not inflate it and no labels are needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sqrt,
    to_json,
    when,
)

from settlebook.llm.frames import stage, with_struct_fields
from settlebook.llm.robust_scatter import RobustScatter, chi_squared_quantile
from settlebook.llm.tasks import apply_text_udf
from settlebook.llm.text_statistics import STATISTICS, text_statistics
from settlebook.operators.dedupe import keep_first_per_key
from settlebook.operators.joins import lookup

# Feature name -> (SQL expression, minimum standard deviation). Sizes are log-transformed and ratios are
# square-root-transformed to bring the features closer to a normal distribution.
FEATURES = {
    "size": ("ln(n_words)", 0.7),
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "line_length": ("ln(n_words / n_lines)", 0.4),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.025),
    "non_letters": ("sqrt(1 - n_letters / word_chars)", 0.05),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.05),
    "duplicate_lines": ("sqrt(n_dup_lines / n_lines)", 0.12),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.12),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    ``false_rejection_rate`` is the fraction of documents that would exceed the distance threshold if the features
    were normally distributed. A (language, source) group with fewer than ``min_group_rows`` documents falls back
    to the language baseline, and a language with too few documents falls back to the corpus baseline.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    support: float = 0.75
    false_rejection_rate: float = 1e-5
    min_group_rows: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``distance`` for each input row.

    ``distance`` is the robust Mahalanobis distance. It is null for rows that fail a heuristic filter, including
    those with null or empty text. A null ``lang`` or ``source`` is treated as a regular value. Duplicate rows are
    each counted and get the same result. Texts are not truncated, and other columns are ignored.
    """
    lang = col("lang").cast("string")
    source = col("source").cast("string")
    # Group keys in fallback order, from most to least specific.
    groups = array(to_json(array(lang, source)), to_json(array(lang)), lit("[]"))
    stats = apply_text_udf(
        docs, text_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    stats_df = stage(
        with_struct_fields(
            docs.select("doc_id", groups.alias("groups"), "text"), stats
        ).drop("text")
    )
    stats_df = stats_df.withColumn(
        "base_failed", (col("n_words") < max(rules.min_words, 1)) | is_repetitive
    )
    stats_df = stats_df.withColumns(
        {
            name: when(~col("base_failed"), expr(expression))
            for name, (expression, _) in FEATURES.items()
        }
    )

    estimator = RobustScatter(
        {name: min_std for name, (_, min_std) in FEATURES.items()}, rules.support
    )
    estimates = estimator.fit(
        stats_df.where(~col("base_failed")).withColumn("group", explode("groups"))
    )
    candidates = stats_df.select("groups").distinct()
    candidates = stage(
        candidates.select(
            col("groups")[0].alias("own"), posexplode("groups").alias("width", "group")
        )
    )
    eligible_estimates = estimates.where(
        (col("n_rows") >= rules.min_group_rows) | (col("group") == "[]")
    )
    baselines = stage(
        keep_first_per_key(
            lookup(candidates, eligible_estimates, "group"), ["own"], "width"
        )
    )

    joined_df = lookup(
        stats_df.withColumn("own", col("groups")[0]), baselines, "own", "left"
    )
    distance = when(~col("base_failed"), sqrt(estimator.squared_distance()))
    max_distance = (
        chi_squared_quantile(1 - rules.false_rejection_rate, len(FEATURES)) ** 0.5
    )
    passed = coalesce(col("distance") <= max_distance, lit(False)).alias("kept")
    return joined_df.withColumn("distance", distance).select(
        "doc_id", *STATISTICS, "base_failed", passed, "distance"
    )
