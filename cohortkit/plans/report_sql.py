"""SQL statements of what the reports return, as text files beside this module.

Each ``sql/<report>.sql`` states in plain SQL what the report of the same name returns, over the
input tables registered as views under their names. The tests run the files in DuckDB and compare
the answers with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def report_sql() -> dict[str, str]:
    """Report name to SQL text, for every SQL file in the folder."""
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
