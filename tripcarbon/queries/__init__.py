"""Named queries over a folder of input tables.

Every query takes ``(spark, tables)`` and an optional ``Scope``, and returns a DataFrame.
Queries that write tables use a temporary warehouse; to keep the tables, call the job in
``tripcarbon.plans`` or ``tripcarbon.streaming`` with your own warehouse.
"""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tripcarbon.queries import carbon, deliveries, estimates, hygiene, streams, traffic


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (deliveries, hygiene, carbon, traffic, estimates, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether ``get_sql`` has a SQL file for this name."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").is_file()


def get_sql(name: str) -> str:
    """Return a query's equivalent DuckDB SQL, which reads views named after the input tables."""
    return with_shared_relations(_read_sql_file(name))


def with_shared_relations(statement: str) -> str:
    """Wrap a statement so it can reference ``raw_trips``, ``clean``, ``enriched`` and the other shared relations."""
    return f"{_read_sql_file('shared_relations')}SELECT * FROM (\n{statement})"


def _read_sql_file(name: str) -> str:
    return (
        resources.files(__name__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
