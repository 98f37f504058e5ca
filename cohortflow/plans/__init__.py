"""Query plans: one function of (spark, tables_dir) per query.

Beside them, ``sql/<name>.sql`` states in plain SQL (DuckDB dialect, over
the input tables as views) what an exact query returns; the test suite runs
both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in (resources.files(__package__) / "sql").iterdir() if p.name.endswith(".sql"))
