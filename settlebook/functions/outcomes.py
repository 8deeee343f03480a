"""Predicates for failed, settled and SLA-compliant trades. Status values must match exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def is_failed() -> Column:
    return col("status").eqNullSafe("Failed")


def is_settled() -> Column:
    return col("status").eqNullSafe("Settled")


def is_sla_met() -> Column:
    """Check the recorded SLA flag, treating null as not met."""
    return col("sla_met").eqNullSafe(True)
