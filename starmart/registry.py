"""Query registry: discovers the public functions that take a SparkSession and a source table directory."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "quality", "maintenance", "reports", "streaming", "analytics")


def find_queries() -> dict[str, Query]:
    """Return all public functions whose first parameters are ``(spark, source_dir)``, keyed by name."""
    queries = {}
    for package in (import_module(f"starmart.{name}") for name in PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if parameters[:2] == ["spark", "source_dir"] and not name.startswith(
                    "_"
                ):
                    queries[name] = function
    return queries
