"""Query discovery, and loading of the DuckDB reference SQL used to test some queries."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = ("plans", "modeling", "explain", "jobs", "streaming")


def discover_queries() -> dict[str, Query]:
    """Return all public functions whose required parameters are exactly `(spark, data_dir)`, keyed by name."""
    queries = {}
    for package_name in QUERY_PACKAGES:
        package = importlib.import_module(f"staycourse.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            queries |= get_module_queries(importlib.import_module(module.name))
    return dict(sorted(queries.items()))


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    return dict(inspect.getmembers(module, _is_query))


def _is_query(candidate: object) -> bool:
    if not inspect.isfunction(candidate) or candidate.__name__.startswith("_"):
        return False
    parameters = inspect.signature(candidate).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def _sql_files() -> dict[str, Traversable]:
    sql_dirs = (
        files(f"staycourse.{package_name}") / "sql" for package_name in QUERY_PACKAGES
    )
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def load_reference_sql(name: str) -> str | None:
    """Return a query as one DuckDB statement over the input tables, or None if it has no SQL equivalent.

    An `{other}` placeholder in a file expands to the statement in `other.sql`.
    """
    file = _sql_files().get(name)
    if file is None:
        return None
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{load_reference_sql(match[1])})",
        file.read_text("utf-8"),
    )
