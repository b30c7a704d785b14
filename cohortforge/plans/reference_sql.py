"""Reference SQL for DuckDB that states what each job returns, used to test the jobs.

Each ``sql/<job>.sql`` file is a plain query over the source tables registered
as views under their own names, written with the jobs' default parameters.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference query for job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a reference query."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
