"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from registrail.plans import (
    answering,
    insights,
    inspection,
    loading,
    merging,
    monitoring,
    streams,
)

MODULES = (loading, merging, streams, answering, inspection, monitoring, insights)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by function name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
