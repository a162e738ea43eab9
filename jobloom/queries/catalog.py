"""Query registry used by the CLI to look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobloom.queries import (
    archive,
    collecting,
    crawling,
    listings,
    market,
    requests,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, data_dir)`` functions, keyed by name."""
    return {
        name: function
        for module in (
            crawling,
            collecting,
            listings,
            requests,
            archive,
            upkeep,
            market,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
