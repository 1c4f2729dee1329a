"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vicinage.queries import (
    approximate,
    indexing,
    learning,
    neighbours,
    reports,
    responses,
    searches,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    indexing,
    upkeep,
    responses,
    reports,
    searches,
    neighbours,
    approximate,
    learning,
    streams,
)


def all_queries() -> dict[str, Query]:
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
