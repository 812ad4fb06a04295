"""DuckDB reference queries for independently validating job results.

Each package has one ``sql/<name>.sql`` file per result. A file references source tables and other SQL
files by name. ``${name}`` inlines another file and its dependencies as a subquery, so that it reads from
any CTE in the enclosing query that shadows a source table.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_LIST_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+(?:, \w+)*)")
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of the SQL file and its transitive dependencies in topological order."""
    tables = (
        table
        for table_list in _TABLE_LIST_PATTERN.findall(_files()[name])
        for table in table_list.split(", ")
    )
    inputs = [table for table in tables if table in _files()]
    return list(
        dict.fromkeys(
            [
                *(
                    dependency
                    for table in inputs
                    for dependency in _resolve_dependencies(table)
                ),
                name,
            ]
        )
    )


def build_query(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dependency} AS (\n{_files()[dependency]})"
        for dependency in _resolve_dependencies(name)
    )
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"({build_query(match[1])})", f"WITH {ctes}\nSELECT * FROM {name}"
    )


def has_query(name: str) -> bool:
    """Return whether a SQL file exists for the named result."""
    return name in _files()
