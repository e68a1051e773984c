"""Discovery of queries and their reference SQL by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from rowtide import plans


def _list_plan_packages() -> list[str]:
    return [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if module.ispkg
    ]


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    queries = {}
    for package in _list_plan_packages():
        module = importlib.import_module(f"{package}.queries")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = member
    return queries


def load_expected_sql() -> dict[str, str]:
    """Return a DuckDB statement over the input tables for each query that has reference SQL, keyed by query name."""
    files = [
        file
        for package in _list_plan_packages()
        for file in resources.files(package).iterdir()
        if file.name.endswith(".sql")
    ]
    return {
        file.name.removesuffix(".sql"): with_shared_terms(file.read_text())
        for file in sorted(files, key=str)
    }


def with_shared_terms(query: str, topic_sql: str = "SELECT * FROM change_topic") -> str:
    """Wrap ``query`` with the CTEs from ``shared_terms.sql``, using ``topic_sql`` as the ``topic`` CTE."""
    shared_ctes = resources.files(plans).joinpath("shared_terms.sql").read_text()
    return f"WITH topic AS ({topic_sql}),\n{shared_ctes}\nSELECT * FROM (\n{query}) AS result"
