"""Predefined queries over a directory of captured topics.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job create
a new directory under ``spark.checkpoint.dir`` and return the output that the job wrote there.

Each ``<name>_sql`` module contains reference implementations of the queries in ``<name>``, written in
plain DuckDB SQL and not designed to scale. The tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "topics",
    "joins",
    "keyed",
    "membership",
    "kinship",
    "operations",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in _QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or ``None`` if it has no fixed expected result."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
