"""Reference SQL (DuckDB dialect) stating what each query returns, one file per query.

The files read the raw tables registered as views under their own names. They serve as
independent statements of the results the DataFrame plans compute, and the tests compare the
two.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have a reference SQL file."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
