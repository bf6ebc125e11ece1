"""Predefined queries that take a SparkSession and a raw data directory and return a DataFrame.

Every query starts from the raw tables. Queries that write output accept ``out_dir``, which
defaults to a temporary directory that lasts for the lifetime of the application.

Each module has a ``*_sql`` counterpart with a reference implementation in plain DuckDB SQL, not
optimized for scale. The tests check that both produce the same results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERY_MODULES = (
    "loading",
    "panels",
    "histories",
    "tables",
    "training",
    "evaluation",
    "audits",
    "loading_steps",
    "training_steps",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions that require only ``spark`` and ``data_dir``, by name."""
    queries = {}
    for module_name in _QUERY_MODULES:
        module = import_module(f"{__name__}.{module_name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required_params = [
                param.name for param in parameters if param.default is param.empty
            ]
            is_public_member = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_member and required_params == ["spark", "data_dir"]:
                queries[name] = function
    return queries
