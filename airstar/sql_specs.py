"""Reference implementations of the jobs in plain SQL.

Each package keeps these queries in its ``sql`` directory. They target DuckDB, read views named after the input tables,
and favor clarity over scalability. No job runs them; the tests compare job output against their results.

A ``-- with: a, b=c`` directive includes query ``a`` as a CTE under its own name and ``c`` under the alias ``b``. The
first binding of an alias takes precedence, so a query can reuse another with different input.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def spec_names() -> set[str]:
    return {path.stem for path in _PACKAGE.glob("*/sql/*.sql")}


def spec_sql(name: str) -> str:
    """Return the named query with all of its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(alias: str, spec_name: str) -> None:
        if alias in ctes:
            return
        [path] = _PACKAGE.glob(f"*/sql/{spec_name}.sql")
        sql = path.read_text(encoding="utf-8")
        for directive in re.findall(r"^-- with: (.*)$", sql, re.MULTILINE):
            for dep_alias, dep_name in re.findall(r"(\w+)(?:=(\w+))?", directive):
                add_cte(dep_alias, dep_name or dep_alias)
        ctes[alias] = sql

    add_cte(name, name)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
