"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)``.

Queries that write output accept an ``output_dir``, and streaming queries accept a ``state_dir``.
If omitted, the query uses a new directory under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidegauge.plans import (
    boards,
    company,
    customers,
    events,
    operations,
    predictions,
    series,
    streams,
    uploads,
)

_QUERY_MODULES = (
    company,
    uploads,
    series,
    boards,
    events,
    customers,
    operations,
    predictions,
    streams,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
