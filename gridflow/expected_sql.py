"""Load the DuckDB reference SQL that defines each query's expected result independently of Spark.

Each statement is stored as `sql/<query name>.sql` next to the query's module. Statements may use the CTEs in
`sources/sql/common_tables.sql` and expect each input table to be registered as a view of the same name.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def prepend_ctes(statement: str) -> str:
    """Prepend the shared CTEs to `statement` to form a complete query."""
    ctes = (files("gridflow.sources") / "sql" / "common_tables.sql").read_text(
        encoding="utf-8"
    )
    return f"{ctes}\nSELECT * FROM (\n{statement}\n)"


def get_expected_sql(query: Callable) -> str | None:
    """Return the complete reference SQL for a query function, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    path = files(package) / "sql" / f"{query.__name__}.sql"
    return prepend_ctes(path.read_text(encoding="utf-8")) if path.is_file() else None
