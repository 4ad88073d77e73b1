"""End-to-end jobs and the queries built on them, each runnable as ``fn(spark, source_dir)``."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """Plain SQL stating what a query returns, kept beside the query's code for tests."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
