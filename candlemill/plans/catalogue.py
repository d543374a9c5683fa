"""Discover the available queries and index them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlemill.plans import (
    alerts,
    bars,
    estimates,
    indicators,
    learning,
    life_cycle,
    loading,
    market,
    serving,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    loading,
    upkeep,
    life_cycle,
    serving,
    indicators,
    bars,
    alerts,
    market,
    streams,
    estimates,
    learning,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in `QUERY_MODULES`, keyed by name in definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
