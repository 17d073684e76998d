"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stocktake.queries import (
    cleaning,
    comparison,
    ingest,
    jobs,
    kpis,
    maintenance,
    materials,
    models,
    profiles,
    streams,
)

TOPICS = (
    jobs,
    ingest,
    cleaning,
    comparison,
    profiles,
    kpis,
    materials,
    maintenance,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
