"""Predefined queries over a directory of Parquet tables.

Each query is a function `(spark, data_dir) -> DataFrame`. Queries that write files also take an `output_dir`,
which defaults to a new scratch directory. A module's companion `*_sql.py` holds the equivalent DuckDB SQL,
which the tests use to compute expected results.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "conversion",
    "ingest",
    "archive",
    "selection",
    "daily",
    "quality",
    "coverage",
    "maps",
    "hydrology",
    "models",
    "updates",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
