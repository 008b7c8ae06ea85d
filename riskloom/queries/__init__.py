"""Predefined queries over a directory containing the standard tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job write its output to a
new working directory. The `*_sql` modules contain DuckDB SQL reference implementations that the tests
compare against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    module_names = (module.name for module in pkgutil.iter_modules(__path__))
    queries = {}
    for module_name in (
        name for name in module_names if name != "inputs" and not name.endswith("_sql")
    ):
        module = importlib.import_module(f"{__name__}.{module_name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
