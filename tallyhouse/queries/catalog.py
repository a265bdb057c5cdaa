"""Registry of predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    accounts,
    exports,
    files,
    learned,
    merging,
    names,
    reports,
    rules,
    streams,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            files,
            merging,
            reports,
            exports,
            rules,
            accounts,
            names,
            streams,
            learned,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }
