"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barmart.plans import (
    ingestion,
    landing,
    learning,
    market,
    quality,
    streams,
    tickers,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in pipeline order."""
    return {
        name: function
        for module in (
            ingestion,
            landing,
            warehouse,
            quality,
            tickers,
            market,
            learning,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
