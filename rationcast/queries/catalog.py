"""Query lookup by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rationcast.queries import (
    accuracy,
    deliveries,
    model_inputs,
    models,
    planning,
    records,
    scenarios,
    steps,
    streams,
    supply,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    records,
    deliveries,
    scenarios,
    model_inputs,
    models,
    accuracy,
    planning,
    supply,
    streams,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
