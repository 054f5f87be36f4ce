"""Reference SQL definitions of the queries.

Each package keeps them in its ``sql`` folder, in DuckDB's dialect and written for clarity rather
than scale. The tests compare the Spark results against them. A statement may reference the source
tables and any other statement by name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def load_statements() -> dict[str, str]:
    """Return the raw SQL of every statement, keyed by name."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def resolve_statement(name: str) -> str:
    """Return the named statement with dependencies inlined, so it reads only source tables."""
    return with_dependencies(load_statements()[name])


def with_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{load_statements()[name]})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> list[str]:
    dependencies = []
    for name in _TABLE_NAME_PATTERN.findall(sql):
        if name in load_statements() and name not in dependencies:
            dependencies += [*_resolve_dependencies(load_statements()[name]), name]
    return list(dict.fromkeys(dependencies))
