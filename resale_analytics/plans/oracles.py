"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each statement lives in ``sql/{job}.sql`` beside the jobs and reads the landed tables as
views named after the tables.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    folder = resources.files("resale_analytics.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
