"""Reference SQL that defines each job's expected output, used to test the Spark code.

A job's reference query is ``sql/<job>.sql`` next to its module. It runs on DuckDB against the
source tables and favors readability over performance. It may select from other reference queries
by name.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def get_specification(job: Callable) -> str | None:
    """Return a job's reference query with its dependencies, or None if it has no specification."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return (
        prepend_dependency_ctes(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def prepend_dependency_ctes(query: str) -> str:
    """Prepend the reference queries that a query depends on as CTEs, in dependency order."""
    sql_files = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in sql_files and name not in dependencies:
                statement = sql_files[name].read_text(encoding="utf-8")
                collect_dependencies(statement)
                dependencies[name] = statement

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS (\n{statement})" for name, statement in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if dependencies else query
