"""Reference SQL specifications for job outputs.

Each job with an exactly specifiable result has a `<job>.sql` file next to its code. The queries
target a DuckDB session in UTC and favour clarity over scalability. Tests compare each job's output
against its spec. A `-- uses: a, b` header on the first line exposes `a.sql`, `b.sql` and their
transitive dependencies as CTEs.
"""

from functools import cache
from pathlib import Path

_USES = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_sql_spec(name: str) -> bool:
    """Return whether `<name>.sql` exists."""
    return name in _load_statements()


def sql_spec(name: str) -> str:
    """Return `<name>.sql` as a single query that depends only on the source extracts."""
    ctes = (
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _load_statements()[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES).split(",")
        if first_line.startswith(_USES)
        else []
    )
    return [
        resolved
        for dep in direct_deps
        for resolved in _resolve_dependencies(dep.strip())
    ] + [name]
