"""Reference DuckDB SQL for the queries. The tests compare each query against its SQL file.

In a file, ``{{name}}`` expands to a subquery from ``sql/name.sql`` or ``sql/shared/name.sql``.
"""

from __future__ import annotations

import re
from importlib import resources

_FOLDER = resources.files("quayside.queries") / "sql"


def read_query_sql(name: str) -> str:
    """Return the SQL for query ``name`` as a single SELECT over the raw tables."""
    query_path = _FOLDER / f"{name}.sql"
    shared_path = _FOLDER / "shared" / f"{name}.sql"
    return expand_subqueries(
        (query_path if query_path.is_file() else shared_path).read_text(
            encoding="utf-8"
        )
    )


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with its subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{read_query_sql(match[1])})", sql
    )


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(
        file.name.removesuffix(".sql") for file in _FOLDER.iterdir() if file.is_file()
    )
