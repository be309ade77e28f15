"""Reference SQL queries for validating job output against a second engine.

Each query is named after its job and stored in the `sql` directory next to the job's module.
Queries target DuckDB and use the raw tables and the business terms defined in
`plans/sql/business_terms.sql`.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_reference_sql(job: Callable) -> str | None:
    """Return the self-contained reference query for `job`, or `None` if it has no SQL equivalent."""
    package, _, _ = job.__module__.rpartition(".")
    query_path = files(package) / "sql" / f"{job.__name__}.sql"
    if not query_path.is_file():
        return None
    terms_path = files("starmart.plans") / "sql" / "business_terms.sql"
    return f"{terms_path.read_text('utf-8')}SELECT * FROM (\n{query_path.read_text('utf-8')})"
