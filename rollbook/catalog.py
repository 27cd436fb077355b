"""Registry of the jobs that run on a data directory, and the reference SQL that specifies their output."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

AREAS = (
    "exports",
    "intake",
    "quality",
    "reports",
    "changes",
    "streaming",
    "identity",
    "models",
)

_USES = re.compile(r"^-- Uses: (.*)$", re.MULTILINE)


def jobs(area: str | None = None) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each area's ``queries`` module. Each takes a session and a data directory."""
    modules = [
        import_module(f"rollbook.{name}.queries")
        for name in ([area] if area else AREAS)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


@cache
def sql_statements() -> dict[str, str]:
    """Return the contents of the files in each area's ``sql`` directory, keyed by name."""
    sql_dirs = (files(f"rollbook.{area}") / "sql" for area in AREAS)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def get_reference_sql(name: str) -> str:
    """Return a single DuckDB query over the input tables that produces the same rows as the named job.

    The SQL states the rules step by step and is not written to scale. Tests compare each job's output against it.
    """
    return expand_sql_dependencies(sql_statements()[name])


def expand_sql_dependencies(sql: str) -> str:
    """Build a standalone query from a statement that declares its dependencies in ``-- Uses:`` lines.

    Each dependency becomes a CTE. ``a AS b`` substitutes statement ``a`` for table ``b`` in everything that follows.
    """
    ctes = (
        f"{alias} AS (\n{body})"
        for alias, body in (_resolve_dependencies(sql) | {"stated_result": sql}).items()
    )
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM stated_result"


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return a statement's transitive dependencies in dependency order, keyed by alias or name."""
    dependencies = {}
    for line in _USES.findall(sql):
        for reference in line.split(", "):
            name, _, alias = reference.partition(" AS ")
            dependencies |= _resolve_dependencies(sql_statements()[name]) | {
                alias or name: sql_statements()[name]
            }
    return dependencies
