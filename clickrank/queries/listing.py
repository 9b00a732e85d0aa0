"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clickrank.queries import (
    collaborative,
    exports,
    inputs,
    periods,
    quality,
    rates,
    recommendations,
    streams,
    training,
    upkeep,
)

QUERY_MODULES = (
    inputs,
    periods,
    rates,
    collaborative,
    recommendations,
    quality,
    exports,
    training,
    upkeep,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def takes(query: Callable[..., DataFrame], param_name: str) -> bool:
    """Check whether a query accepts a parameter, e.g. `store` (state path) or `user_ids` (filter)."""
    return param_name in inspect.signature(query).parameters
