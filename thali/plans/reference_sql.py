"""Reference SQL for the reports, kept beside them as ``sql/<name>.sql``.

Each file is a single DuckDB query over the star tables registered as views
under their own names. They state independently what a report returns and are
used to test the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for the report ``name``."""
    return resources.files("thali.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reports that have reference SQL."""
    folder = resources.files("thali.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
