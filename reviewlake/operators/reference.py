"""Reference SQL (DuckDB dialect) stating what a query returns, kept beside
the operators as ``sql/<query>.sql``; used to test the Spark plans."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of one query, over views named after the tables."""
    return resources.files("reviewlake.operators").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("reviewlake.operators").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
