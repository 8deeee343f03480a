"""Registry of all reports and jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "kpi",
    "views",
    "quality",
    "streaming",
    "dashboards",
    "assistant",
    "rules",
    "forecasting",
    "models",
)


def discover_queries(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name.

    Each function takes a SparkSession and a book's data directory.
    """
    modules = [import_module(f"settlebook.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
