"""Discover the library's named queries and their equivalent SQL.

A named query is a public function ``(spark, data_dir) -> DataFrame`` in the ``queries`` module of
one of ``AREAS``. If it can be expressed in SQL, ``sql/<name>.sql`` next to that module contains the
equivalent DuckDB query, which reads from views named after the tables.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "sources",
    "plans",
    "jobs",
    "ingest",
    "quality",
    "trends",
    "spatial",
    "sketches",
    "models",
    "streaming",
)


def named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name and in ``AREAS`` order."""
    modules = [importlib.import_module(f"epitally.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of ``query``, or None if there isn't one."""
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
