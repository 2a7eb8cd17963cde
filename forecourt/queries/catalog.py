"""Catalog of all named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt.queries import dashboard, estimates, feed, history, maps, store, streams


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query packages, keyed by name."""
    return {
        name: function
        for package in (history, feed, store, dashboard, maps, streams, estimates)
        for name, function in vars(package).items()
        if inspect.isfunction(function)
        and function.__module__ == package.__name__
        and not name.startswith("_")
    }
