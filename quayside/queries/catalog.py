"""Registry of queries by name, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.queries import (
    history,
    imports,
    loads,
    marts,
    nightly,
    quality,
    sellers,
    streams,
    upkeep,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        imports,
        loads,
        nightly,
        upkeep,
        history,
        sellers,
        quality,
        marts,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}


def get_summary(name: str) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(QUERIES[name]).partition("\n")[0]
