"""Catalog of predefined queries, used by the CLI and the tests."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

import mailclock.queries

_SUPPORT_MODULES = ("catalog", "presets", "sql_parts")


class Query(NamedTuple):
    """A predefined query and its optional DuckDB reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions by name, each paired with its ``*_SQL`` constant, if any."""
    queries = {}
    for module_info in pkgutil.iter_modules(mailclock.queries.__path__):
        if module_info.name in _SUPPORT_MODULES:
            continue
        module = importlib.import_module(f"mailclock.queries.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return dict(sorted(queries.items()))
