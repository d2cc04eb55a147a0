"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from runcast.plans import (
    experiments,
    features,
    jobs,
    keywords,
    loads,
    models,
    reports,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        jobs,
        features,
        keywords,
        models,
        experiments,
        reports,
        loads,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def summary(name: str) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def accepts_argument(name: str, argument: str) -> bool:
    """Return whether a query accepts the named argument."""
    return argument in inspect.signature(QUERIES[name]).parameters
