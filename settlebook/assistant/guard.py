"""Extract SQL from an LLM reply and validate it before execution.

The guard is a deliberately conservative text check. It also rejects harmless statements, such as one
that starts with ``WITH`` or references a ``created_at`` column. It catches mistakes, but is no
substitute for running the session under a read-only account.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, lit, lower, rtrim, substr, when

OK = "ok"
NOT_SELECT = "not_select"
STACKED = "stacked"
BANNED = "banned"

# Keywords that write or change permissions, plus both SQL comment markers. Matched as substrings.
BANNED_TEXT = (
    "insert",
    "update",
    "delete",
    "drop",
    "alter",
    "truncate",
    "grant",
    "revoke",
    "create",
    "--",
    "/*",
    "copy ",
    "call ",
)

# Every character with the Unicode White_Space property.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The first pattern to match the lowercased text sets the verdict. Each behaves the same in Python and Spark.
_REFUSAL_PATTERNS = {
    NOT_SELECT: r"\A(?!select)",
    STACKED: r"(?s);.",
    BANNED: "|".join(map(re.escape, BANNED_TEXT)),
}


class RefusedStatementError(ValueError):
    """Raised when a statement is not a single read-only SELECT."""


def get_verdict(statement: str) -> str:
    """Return the reason for rejecting a statement, or ``OK`` if it passes validation."""
    lowered = statement.lower()
    return next(
        (
            verdict
            for verdict, pattern in _REFUSAL_PATTERNS.items()
            if re.search(pattern, lowered)
        ),
        OK,
    )


def extract_sql(reply: Column) -> Column:
    """Strip surrounding whitespace, code fences, the ``sql`` tag and trailing semicolons from a model reply."""

    def trim_whitespace(text: Column) -> Column:
        return btrim(text, lit(_WHITESPACE))

    body = btrim(trim_whitespace(reply), lit("`"))
    sql_text = when(
        body.rlike(r"\A(?i:sql)"), trim_whitespace(substr(body, lit(4)))
    ).otherwise(body)
    return trim_whitespace(rtrim(sql_text, lit(";")))


def with_verdict(replies: DataFrame) -> DataFrame:
    """Add the ``sql_text`` extracted from each ``reply`` and its validation ``verdict``, without running the SQL."""
    lowered = lower("sql_text")
    verdict = when(lowered.isNull(), NOT_SELECT)
    for reason, pattern in _REFUSAL_PATTERNS.items():
        verdict = verdict.when(lowered.rlike(pattern), reason)
    return replies.withColumn("sql_text", extract_sql(col("reply"))).withColumn(
        "verdict", verdict.otherwise(OK)
    )
