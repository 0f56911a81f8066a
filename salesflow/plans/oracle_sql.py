"""SQL statements of query results, for checking the Spark plans with DuckDB.

Each ``sql/<query>.sql`` file states what one query returns, over views named like
the landed tables. They are written independently of the DataFrame plans.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    folder = resources.files("salesflow.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}


def tolerance_statements() -> dict[str, str]:
    """Exact statements of approximate queries; compare with the query's allowed error."""
    folder = resources.files("salesflow.plans") / "sql" / "approx"
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
