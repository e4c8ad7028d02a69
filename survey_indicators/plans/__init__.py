"""Whole jobs: each reads the input tables of a folder and composes the operators.

Every job takes ``(spark, base_dir)`` and returns a DataFrame; jobs that write (loads,
exports, incremental extraction) write under the session's checkpoint folder and return what
they read back.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def result_sql() -> dict[str, str]:
    """DuckDB SQL stating what some jobs return, keyed by job name; the tables are views
    named like the input tables."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_SQL_DIR.glob("*.sql"))}
