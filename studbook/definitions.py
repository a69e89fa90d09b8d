"""Reference SQL queries for validating job results with DuckDB.

Each package stores them in its ``sql`` directory, one file per result. A query references input
tables by name, and may reference another query by its file name. A reference in braces is inlined
as a subquery, so it resolves against any tables that the enclosing query has redefined.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_definition_names() -> list[str]:
    """Return the names of all reference queries."""
    return list(_load_statements())


def get_definition(name: str) -> str:
    """Return the named query with its dependencies inlined, ready to run on the input tables."""
    return inline_dependencies(_load_statements()[name])


def inline_dependencies(statement: str) -> str:
    """Prepend the statement's dependencies as CTEs, and inline braced references as subqueries."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _load_statements() and name not in dependencies:
                collect_dependencies(_load_statements()[name])
                dependencies[name] = _load_statements()[name]

    collect_dependencies(statement)
    if dependencies:
        ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
        statement = f"WITH {ctes}\nSELECT * FROM (\n{statement})"
    return re.sub(
        r"(?<=FROM )\{(\w+)\}", lambda match: f"({get_definition(match[1])})", statement
    )
