"""Reference SQL definitions of the job results, in DuckDB's dialect.

Each definition specifies a result without optimizing for scale and shares no code with the job, so
tests can compare the two. Definitions live in the `sql` directory next to their job. A
`-- uses: a, b` line declares dependencies on other definitions.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

_PACKAGES = ("hearthstat.plans", "hearthstat.streaming")
_USES_PREFIX = "-- uses:"


@cache
def _load_sql_definitions() -> dict[str, str]:
    sql_dirs = (resources.files(package) / "sql" for package in _PACKAGES)
    files = (
        file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    )
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_sql_definitions())


def definition(name: str) -> str:
    """Build one query for the named result over the input tables, with dependencies as CTEs."""
    sql_by_name, ctes = _load_sql_definitions(), {}

    def add_cte(cte_name: str) -> None:
        for line in sql_by_name[cte_name].splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in map(
                    str.strip, line.removeprefix(_USES_PREFIX).split(",")
                ):
                    if dependency not in ctes:
                        add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
