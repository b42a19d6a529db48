"""DuckDB reference queries for validating job results against an independent engine.

A job's query is `sql/<job name>.sql` in its package. It reads the data folder's tables as views, and may use
the CTEs defined in the shared files below.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

_SHARED_CTE_FILES = (
    "sources/sql/parsed_records.sql",
    "plans/sql/star_tables.sql",
    "analytics/sql/logged_plays.sql",
)


def build_expected_sql(job: Callable) -> str | None:
    """Return the full reference query for a job function, or None if the job has no exact SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return with_shared_ctes(sql_path.read_text()) if sql_path.is_file() else None


def with_shared_ctes(query: str) -> str:
    ctes = ",\n".join(
        (files("playmart") / name).read_text().strip() for name in _SHARED_CTE_FILES
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query}\n)"
