"""Reference DuckDB SQL for validating query results against a second engine.

Each ``sql/<name>.sql`` file is a single SELECT over the input tables. It may reference another
file's result by name, and ``build_statement`` prepends those dependencies as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def names() -> set[str]:
    """Return the names of all queries and shared intermediate steps that have reference SQL."""
    return {path.stem for path in _SQL_DIR.glob("*.sql")}


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    steps: dict[str, str] = {}
    _add_step_with_dependencies(name, names(), steps)
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql})" for step, sql in steps.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _add_step_with_dependencies(
    name: str, known_names: set[str], steps: dict[str, str]
) -> None:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if dependency in known_names and dependency not in steps:
            _add_step_with_dependencies(dependency, known_names, steps)
    steps[name] = sql
