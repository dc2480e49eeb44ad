"""Executable specifications that define each job's expected output in DuckDB SQL over the input tables.

A job's specification is ``sql/<job name>.sql`` in the job's package, and the tests compare their results.
A ``{{package/name}}`` placeholder includes another specification as a subquery.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_SUBQUERY_PATTERN = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def load_specification(job: Callable) -> str | None:
    """Return the job's specification SQL, or ``None`` if it has none because its result cannot be specified exactly."""
    package = job.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return (
        expand_subqueries(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def expand_subqueries(sql: str) -> str:
    """Recursively replace each ``{{package/name}}`` placeholder with the referenced specification."""

    def render_subquery(match: re.Match) -> str:
        sql_file = files(__package__) / match[1] / "sql" / f"{match[2]}.sql"
        return f"(\n{expand_subqueries(sql_file.read_text(encoding='utf-8'))})"

    return _SUBQUERY_PATTERN.sub(render_subquery, sql)
