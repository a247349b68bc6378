"""Query registry used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trailset.queries import (
    behaviour,
    data_quality,
    estimates,
    feeds,
    history_reports,
    learning,
    stores,
    streams,
    training_sets,
)

MODULES = (
    training_sets,
    stores,
    feeds,
    data_quality,
    history_reports,
    behaviour,
    estimates,
    streams,
    learning,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL that reproduces a query's exact result, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
