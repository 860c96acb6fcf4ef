"""Reference SQL for the reports, in the DuckDB dialect.

Each ``sql/<query>.sql`` file states independently, as a plain SQL query
over the extract tables (registered as views under their table names), what
the Spark job of the same name returns.  The test suite runs both and
compares the results as multisets of rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
