"""Expected results of the table jobs, stated as DuckDB SQL over the same tables.

Each ``<name>.sql`` file computes what the job of the same name in
`termsim.plans.table_queries` returns, from the tables registered as views
under their names. The test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have an SQL statement of their expected rows."""
    return sorted(p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL statement of the job `name`."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
