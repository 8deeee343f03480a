"""Statistical randomness tests for tokens, implemented as column expressions.

Generated keys pass. Identifiers, paths, counters and padding fail because their characters are non-uniform or
serially correlated.
"""

from __future__ import annotations

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    cbrt,
    coalesce,
    exp,
    instr,
    least,
    lit,
    ln,
    log1p,
    octet_length,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    transform,
    try_divide,
    when,
)

from settlebook.llm.expressions import let, total

# Alphabets of common key encodings, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "upper_base36": digits + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

# Tokens are short relative to the alphabet size, so uniformity is also tested on these coarser bins.
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")


def detect_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet containing all of the token's characters, or null if none does."""
    return coalesce(
        *(
            when(token.rlike(f"^[{re.escape(chars)}]+$"), name)
            for name, chars in ALPHABETS.items()
        )
    )


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return the p-value for the null hypothesis that the token is random, combining tests with Fisher's method."""
    alphabet = coalesce(
        *(when(encoding == name, chars) for name, chars in ALPHABETS.items())
    )

    def sum_neg_log_p(chars: Column) -> Column:
        midpoint = (F.length(chars) + 1) / 2
        centred = transform(
            split(token, ""), lambda symbol: instr(chars, symbol) - midpoint
        )
        order_log_p = let(
            centred,
            lambda xs: _runs_test_log_p(xs)
            + _serial_correlation_log_p(xs, F.length(chars)),
        )
        return -(
            _symbol_uniformity_log_p(token, chars)
            + _class_uniformity_log_p(token, chars)
            + order_log_p
        )

    return let(
        let(alphabet, sum_neg_log_p),
        lambda x: least(exp(-x) * (1 + x + x**2 / 2 + x**3 / 6), lit(1.0)),
    )


# Each test below returns the natural logarithm of its p-value.


def _symbol_uniformity_log_p(token: Column, alphabet: Column) -> Column:
    length = octet_length(token)
    alphabet_size = F.length(alphabet)
    counts = transform(
        split(alphabet, ""),
        lambda symbol: length - octet_length(replace(token, symbol)),
    )
    statistic = (
        total(transform(counts, lambda count: count**2)) * alphabet_size / length
        - length
    )
    return _log_chi_squared_tail(statistic, alphabet_size - 1)


def _class_uniformity_log_p(token: Column, alphabet: Column) -> Column:
    def chi_squared_term(pattern: str) -> Column:
        prob = regexp_count(alphabet, lit(pattern)) / F.length(alphabet)
        observed = regexp_count(token, lit(pattern))
        return let(
            prob * octet_length(token),
            lambda expected: try_divide((observed - expected) ** 2, expected),
        )

    class_terms = array_compact(array(*map(chi_squared_term, _CHARACTER_CLASSES)))
    return let(
        class_terms, lambda terms: _log_chi_squared_tail(total(terms), size(terms) - 1)
    )


def _runs_test_log_p(centred: Column) -> Column:
    """Test runs above and below the alphabet midpoint. In a random token, each step starts a run with p = 1/2."""
    n_pairs = size(centred) - 1
    sign_changes = size(
        F.filter(_neighbour_products(centred), lambda product: product < 0)
    )
    return math.log(2) + _log_normal_tail(
        F.abs(2 * sign_changes - n_pairs) / sqrt(n_pairs)
    )


def _serial_correlation_log_p(centred: Column, alphabet_size: Column) -> Column:
    variance = (alphabet_size**2 - 1) / 12
    z_score = total(_neighbour_products(centred)) / (variance * sqrt(size(centred) - 1))
    return math.log(2) + _log_normal_tail(F.abs(z_score))


def _neighbour_products(values: Column) -> Column:
    return transform(
        F.slice(values, 2, size(values)), lambda value, i: value * values[i]
    )


def _log_chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared log survival function with the Wilson-Hilferty (1931) cube-root transform."""
    variance = 2 / (9 * dof)
    return _log_normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _log_normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal log survival function (Borjesson and Sundberg 1979).

    The tail probability is accurate to within 0.3%, even for extreme z-scores.
    """

    def log_survival(z: Column) -> Column:
        log_tail = -(z**2) / 2 - ln(
            math.sqrt(2 * math.pi) * (0.661 * F.abs(z) + 0.339 * sqrt(z**2 + 5.51))
        )
        return when(z >= 0, log_tail).otherwise(log1p(-exp(log_tail)))

    return let(z_score, log_survival)
