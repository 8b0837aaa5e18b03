"""Reference SQL queries that specify the expected output of the jobs.

A job with an exact result has a ``sql/<job>.sql`` file next to its code. The query runs in DuckDB
against the source tables and favors readability over scalability; tests compare the job's output
with its result. A ``-- uses: a, b`` line makes other specifications available to it by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_specification(name: str) -> bool:
    return name in _SQL_FILES


def load_specification(name: str) -> str:
    """Load the named specification as a self-contained query."""
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def inline_dependencies(sql: str) -> str:
    """Prepend the transitive dependencies of ``sql`` as common table expressions."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(sql, dependencies)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{query})" for name, query in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            if name not in dependencies:
                query = _SQL_FILES[name].read_text(encoding="utf-8")
                _collect_dependencies(query, dependencies)
                dependencies[name] = query
