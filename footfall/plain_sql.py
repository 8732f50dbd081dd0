"""Plain SQL reference implementations of the preset queries.

The statements live in each subpackage's ``sql`` directory. They target DuckDB, read from views named after the
input tables, and implement each rule as directly as possible, without regard to scale. This makes them an
independent check of the Spark plans. A ``-- uses: a, b`` directive on the first line declares dependencies on
other statements, whose results can then be referenced by name.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def build_sql(name: str) -> str:
    """Return the named statement with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_statements()[dep]}\n)"
        for dep in _resolve_dependencies(name)
    )
    statement = _load_statements()[name]
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    first_line = _load_statements()[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


@cache
def _load_statements() -> dict[str, str]:
    sql_dirs = [
        package / "sql" for package in files("footfall").iterdir() if package.is_dir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
