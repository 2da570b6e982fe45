"""Registry of built-in queries, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gustlake.queries import analysis, bronze, gold, live, reports, silver, upkeep

Query = Callable[[SparkSession, str], DataFrame]

CATALOG: dict[str, Query] = {
    name: function
    for module in (bronze, silver, gold, reports, analysis, live, upkeep)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
