"""Independent DuckDB SQL reference implementations of the jobs, over views named after the source tables.

The queries are deliberately naive, using a single window or join where the jobs split and
pre-aggregate. The tests compare each job's output with its reference query.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PREFIX = "-- uses: "


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_query(name: str) -> str:
    """Build a self-contained query, including the dependencies listed after ``-- uses:`` as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = next(_SQL_DIR.rglob(f"{cte_name}.sql")).read_text(encoding="utf-8")
        if sql.startswith(_USES_PREFIX):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_PREFIX).split(", ")
            ):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
