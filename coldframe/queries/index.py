"""Query lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from coldframe.queries import (
    alignment,
    device,
    evaluation,
    history,
    ingestion,
    monitoring,
    prediction,
    streams,
    tables,
    training,
)

_MODULES = (
    alignment,
    device,
    evaluation,
    history,
    ingestion,
    monitoring,
    prediction,
    streams,
    tables,
    training,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find_query(name: str) -> Callable[..., DataFrame]:
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name]
