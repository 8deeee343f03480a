"""Detect and redact credentials using only built-in Spark functions, without shuffling any text.

Three regex patterns match known secret formats. In addition, every long token in a key-like alphabet is run
through the tests in :mod:`settlebook.llm.randomness` and reported as ``random`` unless they reject randomness.

Rejection thresholds are computed over the whole corpus with the Benjamini-Hochberg (1995) procedure. It is
stratified by encoding and length bucket because statistical power grows with token length: if pooled, a large
number of long, clearly non-random tokens would lower the evidence threshold for short ones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    log10,
    map_from_arrays,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from settlebook.functions.columns import unique_column_name
from settlebook.llm.expressions import let, prefix_scan
from settlebook.llm.randomness import detect_encoding, randomness_p_value

# Secret kind -> (regex, minimum secret length). Each regex ends with a single group that captures the secret.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM = "random"
FALSE_DISCOVERY_RATE = 0.01

_LONG_TOKEN = r"([A-Za-z0-9+/_-]{20,})"
_WORDS_OR_NUMBER = r"^([a-z+/_-]+|[A-Z][a-z+/_-]+|[A-Z+/_-]+|[0-9+/_-]+)$"

# P-values are rounded up to discrete log-scale levels, which bounds the histogram size and errs towards reporting.
_LEVELS_PER_DECADE = 50
_MIN_P_VALUE = 1e-20


def scan_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) spans, in code points with an exclusive end.

    Spans are sorted by start and then by kind, and spans of different kinds may overlap. Of the tokens
    classified as non-random, the fraction that is actually random is at most about ``false_discovery_rate``.

    A span covers only the secret value. With ``whole_matches``, an assignment's span starts at its keyword.

    All rows, including duplicates, and all other columns are preserved. An existing ``secrets`` column is
    overwritten. Null or empty text yields no spans, and texts are never truncated.
    """
    thresholds = compute_evidence_thresholds(docs, false_discovery_rate)
    return docs.withColumn(
        "secrets", find_secret_spans(_text(), thresholds, whole_matches)
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace the secrets that :func:`scan_secrets` detects in ``text`` with ``placeholder``.

    Overlapping or adjacent spans are merged. Null texts, texts without secrets and all other columns are unchanged.
    """
    spans_col = unique_column_name(docs, "secrets")
    scanned_df = docs.withColumn(
        spans_col,
        find_secret_spans(
            _text(), compute_evidence_thresholds(docs, false_discovery_rate)
        ),
    )
    redacted = when(
        size(spans_col) > 0, _redact_spans(_text(), col(spans_col), placeholder)
    ).otherwise(col("text"))
    return scanned_df.withColumn("text", redacted).drop(spans_col)


def compute_evidence_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the minimum evidence level that classifies a token as non-random, per encoding and length bucket.

    Strata with no significant level are omitted. There are at most 8 encodings times 31 length buckets, each with
    a histogram of at most 1,001 levels.
    """
    tokens = docs.select(
        explode(regexp_extract_all(_text(), lit(_LONG_TOKEN))).alias("token")
    )
    scores = tokens.select(inline(array(_score_token(col("token"))))).where(
        col("stratum").isNotNull()
    )
    window = Window.partitionBy("stratum")
    rank_fraction = F.sum("count").over(window.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(window)
    histogram = (
        scores.groupBy("stratum", "level")
        .count()
        .withColumn("bar", false_discovery_rate * rank_fraction)
    )
    significant_levels = histogram.where(
        F.pow(10.0, -col("level") / _LEVELS_PER_DECADE) <= col("bar")
    )
    return dict(significant_levels.groupBy("stratum").agg(F.min("level")).collect())


def find_secret_spans(
    text: Column, thresholds: Mapping[str, int], whole_matches: bool = False
) -> Column:
    """Return the secret spans in a non-null text, using thresholds from :func:`compute_evidence_thresholds`."""
    threshold_map = map_from_arrays(
        lit(list(thresholds)).cast("array<string>"),
        lit(list(thresholds.values())).cast("array<long>"),
    )

    def is_random(match: Column) -> Column:
        def is_below_threshold(score: Column) -> Column:
            return coalesce(
                score["level"] < try_element_at(threshold_map, score["stratum"]),
                score.isNotNull(),
            )

        return let(_score_token(match["value"]), is_below_threshold)

    def match_rule(pattern: str, min_length: int) -> Column:
        return F.filter(
            _find_matches(text, pattern, whole_matches),
            lambda m: length(m["value"]) >= min_length,
        )

    def to_ranked_spans(rank: int, matches: Column) -> Column:
        return transform(
            matches,
            lambda m: struct(
                m["start"].alias("start"),
                lit(rank).alias("rank"),
                m["end"].alias("end"),
            ),
        )

    def label_span(span: Column) -> Column:
        kind = lit([*PATTERNS, RANDOM])[span["rank"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    findings = [
        *(match_rule(*rule) for rule in PATTERNS.values()),
        F.filter(_find_matches(text, _LONG_TOKEN), is_random),
    ]
    return transform(
        sort_array(concat(*(to_ranked_spans(*pair) for pair in enumerate(findings)))),
        label_span,
    )


def _text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _score_token(token: Column) -> Column:
    """Return a token's ``stratum`` and ``level`` of evidence against randomness, or null if it is not a candidate."""

    def build_score(encoding: Column) -> Column:
        stratum = concat_ws(":", encoding, length(F.bin(octet_length(token))))
        level = floor(
            -log10(greatest(randomness_p_value(token, encoding), lit(_MIN_P_VALUE)))
            * _LEVELS_PER_DECADE
        )
        return when(
            encoding.isNotNull(), struct(stratum.alias("stratum"), level.alias("level"))
        )

    return when(
        ~token.rlike(_WORDS_OR_NUMBER), let(detect_encoding(token), build_score)
    )


def _find_matches(text: Column, pattern: str, whole_matches: bool = False) -> Column:
    """Return the ``value``, ``start`` and ``end`` of the final capture group in each leftmost, non-overlapping match.

    With ``whole_matches``, ``start`` is the start of the full match.

    Spark does not expose match offsets, so they are computed by splitting the text after each match and taking
    the cumulative sum of the segment lengths. Texts without matches skip this step.
    """
    segments = regexp_extract_all(text, lit(rf"\G(?s:.*?){pattern}"), 0)
    ends = prefix_scan(transform(segments, lambda segment: length(segment)))

    def build_match(matched_text: Column, end: Column) -> Column:
        value = (
            regexp_extract(matched_text, pattern, 1) if whole_matches else matched_text
        )
        return struct(
            value.alias("value"),
            (end - length(matched_text)).alias("start"),
            end.alias("end"),
        )

    def add_offsets(values: Column) -> Column:
        return zip_with(
            values, when(size(values) > 0, ends).otherwise(array()), build_match
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0 if whole_matches else 1), add_offsets
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Join the text segments outside the spans, using the placeholder as the separator."""
    starts = array_prepend(prefix_scan(spans["end"], greatest), 0)
    ends = array_append(spans["start"], length(text))
    segments = F.filter(
        arrays_zip(starts.alias("start"), ends.alias("end")),
        lambda segment, i: (segment["end"] > segment["start"])
        | (i == 0)
        | (i == size(spans)),
    )

    # Slice a character array for direct indexing; substring would rescan the text from the start on every call.
    def extract_segments(characters: Column) -> Column:
        return transform(
            segments,
            lambda s: array_join(
                F.slice(characters, s["start"] + 1, s["end"] - s["start"]), ""
            ),
        )

    return array_join(let(split(text, ""), extract_segments), placeholder)
