"""Reference SQL for the reports whose results can be stated in plain SQL.

Each ``sql/<name>.sql`` file states, over the landed tables registered as
views under their own names, what the job of the same name returns with its
default parameters.  The test suite runs these statements on an embedded
engine and compares them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The statement for report ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Every report that has a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
