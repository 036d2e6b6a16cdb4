"""Catalog of built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("reports", "diagnostics", "quality", "models", "plans", "streaming")


def discover_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = importlib.import_module(f"{__package__}.{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all :data:`PACKAGES`, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in discover_queries(package).items()
    }
