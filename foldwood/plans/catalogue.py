"""Look up queries by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foldwood.plans import (
    evaluation,
    models,
    preparation,
    raw_files,
    stored_trees,
    streams,
    tree_learning,
)

_QUERY_MODULES = (
    raw_files,
    preparation,
    tree_learning,
    stored_trees,
    models,
    evaluation,
    streams,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_named_sql() -> dict[str, str]:
    """Return the DuckDB SQL of each query that has any, looked up by its upper-cased name."""
    statements = {
        name: getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
        for name, query in get_named_queries().items()
        if query.__module__ != models.__name__
    }
    return {name: sql for name, sql in statements.items() if sql}
