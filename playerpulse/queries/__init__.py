"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory contains the tables listed in ``playerpulse.sources.dataset`` and is never modified. Jobs that write
output use a new directory under ``spark.checkpoint.dir``.
"""

import importlib
import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

_MODULES = ("feed", "scoring", "loads", "reports", "streams", "models")


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql() -> dict[str, str]:
    """Return equivalent DuckDB SQL for each query with an exact result, for use as a reference in tests.

    A ``{{name}}`` placeholder in a SQL file expands to the shared clauses in ``sql/shared/name.sql``.
    """
    sql_dir = resources.files(__name__) / "sql"

    def render_sql(name: str) -> str:
        template = (sql_dir / f"{name}.sql").read_text().strip()
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: render_sql(f"shared/{match[1]}"), template
        )

    names = [
        file.name.removesuffix(".sql")
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    ]
    return {name: render_sql(name) for name in sorted(names)}
