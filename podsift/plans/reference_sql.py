"""Reference SQL for DuckDB that states what some reports return.

Each ``sql/<report>.sql`` computes the report of the same name over views
registered under the table names; the tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Report name -> DuckDB SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
