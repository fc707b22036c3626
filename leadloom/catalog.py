"""Registry of named queries on the CRM tables: the public functions of the `queries` modules.

Each query takes a session and a directory of input tables, and returns a DataFrame.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "incremental",
    "jobs",
    "models",
    "plans.attribution",
    "plans.calling",
    "plans.conversion",
    "plans.customers",
    "plans.funnel",
    "plans.leads",
    "plans.orders",
    "plans.routing",
    "plans.shipments",
    "streaming",
)


def get_named_queries() -> dict[str, Query]:
    """Return the query functions keyed by name, in module order."""
    queries = {}
    for package in QUERY_MODULES:
        module = importlib.import_module(f"leadloom.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
