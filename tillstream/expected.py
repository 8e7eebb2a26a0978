"""Reference SQL (DuckDB dialect) that tests use to compute the expected result of each query.

Each query's SQL file is named after it and stored in the `sql` directory next to its module. Statements
run in UTC against views of the exported tables, and may use the CTEs defined in two shared files.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_CTE_PATHS = (
    _PACKAGE_DIR / "plans/sql/entities.sql",
    _PACKAGE_DIR / "ingest/sql/judged_messages.sql",
)


def with_shared_ctes(statement: str) -> str:
    shared_ctes = ",\n".join(path.read_text() for path in _SHARED_CTE_PATHS)
    return f"WITH\n{shared_ctes}SELECT * FROM (\n{statement}\n)"


def expected_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(sql_path.read_text()) if sql_path.exists() else None
