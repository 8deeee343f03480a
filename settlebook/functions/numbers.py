"""Deterministic arithmetic whose results do not depend on partitioning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    greatest,
    least,
    lit,
    log,
    rint,
    shiftright,
    signum,
    try_divide,
    try_mod,
    when,
)

from settlebook.functions.columns import as_column

MONEY_TOTAL = "decimal(38,2)"
_SLICE_BITS = 21


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of a decimal amount, or null if every amount is null."""
    return F.sum(amount).cast(MONEY_TOTAL)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if the denominator is zero."""
    quotient = try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
    # Adding zero turns -0.0 into 0.0.
    return quotient + 0.0


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """Return the change as a fraction of the signed ``previous`` value, or null if that value is zero."""
    return ratio(as_column(current) - as_column(previous), previous)


def mean_half_up(total: Column | str, count: Column | str, places: int) -> Column:
    """Divide an exact total by a count, rounding half away from zero. ``places`` must be at most two."""
    return F.round(_mean(total, count), places)


def mean_half_even(total: Column | str, count: Column | str, places: int) -> Column:
    """Divide an exact total by a count, rounding half to even. ``places`` must be at most two."""
    return bround(_mean(total, count), places)


def percentage(count: Column | str, total: Column | str) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half away from zero to two decimals."""
    return mean_half_up(as_column(count) * 100, total, 2).cast("decimal(5,2)")


def divide_half_up(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two money totals exactly, rounding half away from zero. ``places`` must be at most five.

    Division at this precision rounds to six decimals, and double rounding can leave the last digit off
    by one. Subtracting the remainder first truncates the quotient exactly, one digit after ``places``.
    """
    scale_factor = 10 ** (places + 1)
    dividend = numerator.cast(MONEY_TOTAL) * scale_factor
    divisor = denominator.cast(MONEY_TOTAL)
    truncated = (
        try_divide(dividend - try_mod(dividend, divisor), divisor) / scale_factor
    )
    return F.round(truncated, places).cast(f"decimal(38,{places})")


def usd_cents(amount: Column | str, fx_rate: Column | str) -> Column:
    """Convert an amount to integer US cents using doubles and half-even rounding. Later arithmetic is exact."""
    return rint(as_column(amount).cast("double") * as_column(fx_rate) * 100).cast(
        "bigint"
    )


def cents_to_dollars(cents: Column) -> Column:
    """Convert integer cents to an exact decimal dollar amount."""
    return cents * Decimal("0.01")


def to_usd(amount: Column | str, fx_rate: Column | str) -> Column:
    """Convert an amount to decimal US dollars using :func:`usd_cents`."""
    return cents_to_dollars(usd_cents(amount, fx_rate)).cast("decimal(20,2)")


def overflow_safe_sum(value: Column | str) -> Column:
    """Sum 64-bit integers into a decimal that may exceed 64 bits.

    Three 21-bit slices are summed separately, which is several times faster than summing decimals and
    supports four trillion rows per group.
    """
    value = as_column(value)
    base = 2**_SLICE_BITS
    high_sum = F.sum(shiftright(value, 2 * _SLICE_BITS)).cast("decimal(38,0)")
    middle_sum = F.sum(shiftright(value, _SLICE_BITS).bitwiseAND(base - 1))
    return (high_sum * base + middle_sum) * base + F.sum(value.bitwiseAND(base - 1))


def clip(
    value: Column,
    low: float | Decimal | None = None,
    high: float | Decimal | None = None,
) -> Column:
    """Clip a value to the given bounds. Unlike ``least`` and ``greatest`` alone, this preserves nulls."""
    clipped = value if low is None else greatest(value, lit(low))
    clipped = clipped if high is None else least(clipped, lit(high))
    return when(value.isNotNull(), clipped)


def log_scale_bucket(
    value: Column, buckets_per_log_unit: int, linear_threshold: int = 1
) -> Column:
    """Return a value's bucket index on a logarithmic scale. The index is non-decreasing in the value.

    Integers with magnitude below ``linear_threshold`` each get their own bucket. A 38-digit decimal
    spans less than 88 natural-log units, so there are at most
    ``2 * (linear_threshold + 88 * buckets_per_log_unit)`` buckets.
    """
    magnitude = F.abs(value)
    bucket = when(magnitude < linear_threshold, rint(magnitude)).otherwise(
        linear_threshold + log(magnitude / linear_threshold) * buckets_per_log_unit
    )
    return (signum(value) * bucket).cast("int")


def _mean(total: Column | str, count: Column | str) -> Column:
    """Return the mean to 16 decimals, which is enough to round it as if it were exact.

    With a count below 10^13, a mean is either exactly on a rounding tie or at least 5e-16 from it. Spark's
    ``avg`` keeps only four more decimals than its input, so double rounding would turn 0.00499975 into 0.01.
    """
    return try_divide(
        as_column(total).cast("decimal(24,2)"), as_column(count).cast("decimal(13,0)")
    )
