"""Array column expressions with no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    log2,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark re-evaluates each reference inside array functions."""
    return transform(F.array(value), lambda x: body(x))[0]


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_scan(
    values: Column,
    combine: Callable[[Column, Column], Column] = lambda left, right: left + right,
) -> Column:
    """Return the inclusive prefix scan of an array under an associative ``combine`` (cumulative sum by default).

    Doubles the stride over log n passes, since appending to an accumulator would copy it for each element.
    """

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def build_steps(array: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))

    return let(values, lambda array: aggregate(build_steps(array), array, apply_step))


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1)."""
    return (shiftrightunsigned(hash_value, 12) + 0.5) / float(2**52)
