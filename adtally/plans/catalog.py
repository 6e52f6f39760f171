"""Discover the named queries and their SQL equivalents."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from adtally.plans import (
    analysis,
    attribution,
    dashboard,
    estimates,
    ingest,
    live,
    models,
    quality,
    spend,
    traffic,
    warehouse,
)

_MODULES = (
    analysis,
    warehouse,
    ingest,
    live,
    quality,
    dashboard,
    spend,
    traffic,
    attribution,
    estimates,
    models,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB SQL equivalent of ``query``, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
