"""Discovery of named queries and their reference SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyloom import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all query functions in this package, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, func in inspect.getmembers(module, inspect.isfunction):
            has_query_signature = list(inspect.signature(func).parameters) == [
                "spark",
                "data_dir",
            ]
            if has_query_signature and not name.startswith(("_", "load_")):
                registry[name] = func
    return dict(sorted(registry.items()))


def sql_of(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
