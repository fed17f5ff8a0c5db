"""Reference SQL definitions of the built-in queries, in the DuckDB dialect.

Each definition is stored in its package's `sql` directory and favours clarity over scalability.
The tests compare them with the Spark plans, with which they share no code. Definitions reference
input tables and other definitions by name. All of them assume the demo settings.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:from|join)\s+(\w+)")


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def list_definition_names() -> list[str]:
    return sorted(_load_sql_definitions())


def sql_definition(name: str) -> str:
    """Return the named definition as a self-contained SQL statement over the input tables."""
    return expand_with_ctes(_load_sql_definitions()[name])


def expand_with_ctes(statement: str) -> str:
    """Prepend the definitions that a statement depends on as materialized CTEs."""
    ctes = ",\n".join(
        f"{name} as materialized (\n{_load_sql_definitions()[name]}\n)"
        for name in _resolve_dependencies(statement)
    )
    return f"with {ctes}\nselect * from (\n{statement}\n)" if ctes else statement


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of a statement's direct and transitive dependencies, in topological order."""
    direct_deps = [
        name
        for name in _TABLE_REFERENCE_PATTERN.findall(re.sub("--.*", "", statement))
        if name in _load_sql_definitions()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_sql_definitions()[name]), name)
        )
    )
