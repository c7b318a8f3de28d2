"""Predefined queries with the signature ``query(spark, data_dir)``, run over a directory of input tables.

Inputs are read-only. Queries that write data use a new directory under the session's checkpoint
directory. The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as a reference.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "documents",
    "loads",
    "changes",
    "search",
    "reports",
    "backups",
    "files",
    "queue",
    "writes",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query(name: str) -> Query:
    """Look up a query by name. Raises LookupError listing the available queries if the name is unknown."""
    queries = all_queries()
    if name not in queries:
        raise LookupError(
            f"There is no query named {name}. Choose from: {', '.join(queries)}"
        )
    return queries[name]
