"""DuckDB SQL reference implementations of the queries at default settings, used to test the Spark jobs.

There is one ``.sql`` file per query. A file can read the raw tables and reference other queries by file name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_files() -> dict[str, str]:
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {file.name.removesuffix(".sql"): file.read_text() for file in sql_files}


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
        if table in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
                name,
            ]
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement over the raw tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
