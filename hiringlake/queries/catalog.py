"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hiringlake.queries import (
    employers,
    extraction,
    forum,
    ingest,
    layers,
    learning,
    market,
    model,
    quality,
    reports,
    scans,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    scans,
    ingest,
    extraction,
    layers,
    reports,
    market,
    employers,
    forum,
    quality,
    model,
    streams,
    learning,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
