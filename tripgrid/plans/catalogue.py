"""Registry of queries and their reference SQL statements, keyed by query name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripgrid.plans import (
    ingestion,
    predictions,
    prefixes,
    profiles,
    routes,
    streams,
    traffic,
    trips,
)

_QUERY_MODULES = (
    ingestion,
    trips,
    profiles,
    prefixes,
    routes,
    traffic,
    streams,
    predictions,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

SQL_STATEMENTS: dict[str, str] = {
    name: statement
    for name, function in QUERIES.items()
    if (statement := getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None))
}
