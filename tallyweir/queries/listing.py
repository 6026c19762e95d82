"""Discovery of the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyweir import queries


class Query(NamedTuple):
    """A query function and its optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def discover_queries() -> dict[str, Query]:
    """Return a `Query` for every function in this package with the signature `(spark, data_dir)`, keyed by name."""
    queries_by_name = {}
    for module_info in iter_modules(queries.__path__, f"{queries.__name__}."):
        module = import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters) == ["spark", "data_dir"]:
                queries_by_name[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return queries_by_name
