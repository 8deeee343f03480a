"""Synthetic text generators and DataFrame helpers for tests."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "ÄÖ ü 😀 \x00 İ ß end",
    "again " * 30_000,
    "One",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "cell rows_before record rank place row version band bucket digest component_id count first group label start "
    "shard slot secrets leaks toxicity lang_pred lang_score length ids offset part event n_words distance _copy _salt"
).split()

_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_LOWER_CASE) if lower else text or "",
    )


def generate_words(
    seed,
    num_words,
    syllables=("ba", "ko", "mi", "ne", "ru", "sa", "te", "vo", "li", "da", "pe", "gu"),
):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def format_paragraphs(words):
    """Format words as eight-word sentences, with three sentences per line."""
    sentences = [
        " ".join(words[start : start + 8]).capitalize() + "."
        for start in range(0, len(words), 8)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def documents(spark, texts):
    """Create a DataFrame from (doc_id, text) tuples or plain texts, which use their zero-based index as doc_id."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, rows, "doc_id long, text string")


def create_df(spark, rows, schema):
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


def assert_other_columns_preserved(row, *replaced_columns):
    assert {
        row[name]
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
        if name not in replaced_columns
    } == {"mine"}
