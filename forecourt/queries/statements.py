"""Reference SQL for the queries, written for DuckDB over views named after the input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS = Path(__file__).with_name("shared_views.sql")


def load_query_sql(query: Callable, variant: str = "") -> str | None:
    """Load `<query name><variant>.sql` from the query's directory, or return None if it does not exist.

    The `_fixed_columns` variant is for queries with implementation-dependent or approximate columns.
    It covers only the remaining, deterministic columns.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}{variant}.sql")
    return (
        with_shared_views(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def with_shared_views(statement: str) -> str:
    """Wrap the statement in a subquery and prepend the shared view definitions."""
    return (
        f"{_SHARED_VIEWS.read_text(encoding='utf-8')}\nSELECT * FROM (\n{statement}\n)"
    )
