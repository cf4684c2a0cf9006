"""Reference DuckDB queries that tests compare each job's output against.

A job's query is ``sql/<job>.sql`` in its package. It uses straightforward joins and window
functions and is not tuned for scale. Shared CTEs are defined in ``touchledger/sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def get_job_sql(job: Callable) -> str | None:
    """Return the job's reference query over the input tables, or None if it has no SQL form."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return with_shared_ctes(path.read_text("utf-8")) if path.exists() else None


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` depends on."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            path = _SHARED_SQL_DIR / f"{name}.sql"
            if name not in ctes and path.exists():
                collect_dependencies(body := path.read_text("utf-8"))
                ctes[name] = f"{name} AS (\n{body})"

    collect_dependencies(query)
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"
