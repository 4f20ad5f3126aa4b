"""Reference SQL for DuckDB that states what several jobs return.

Each ``sql/<job>.sql`` file is a standalone query over the tables registered as views
under their own names, with the jobs' default run time and settings. The tests run
both engines on the same Parquet files and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_queries() -> dict[str, str]:
    """Job name to DuckDB SQL text."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
