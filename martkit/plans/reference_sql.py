"""Reference SQL for the mart queries, one ``.sql`` file per query beside the mart code.

Each file states the query's result in plain SQL over the input tables registered as views
under their table names. The tests run it in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def sql_text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {name: sql_text(name) for name in available()}
