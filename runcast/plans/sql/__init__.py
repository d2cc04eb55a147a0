"""DuckDB SQL reference implementations of the exact queries, used by the tests to validate the Spark jobs.

Each file is named after its query and references the input tables by name. A ``-- uses: a, b`` directive
declares the other queries it depends on, which it references as tables.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


@cache
def stated_queries() -> dict[str, str]:
    """Return the SQL text of every reference query, keyed by query name."""
    paths = sorted(
        (path for path in files(__name__).iterdir() if path.name.endswith(".sql")),
        key=str,
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def standalone_sql(query_name: str) -> str:
    """Return a query's SQL with its dependencies included as CTEs, so that it requires only the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{stated_queries()[cte_name]})"
        for cte_name in _resolve_dependencies(query_name)
    )
    return f"WITH {ctes}\nSELECT * FROM {query_name}"


def _resolve_dependencies(query_name: str) -> list[str]:
    directives = [
        line.removeprefix(_USES_DIRECTIVE)
        for line in stated_queries()[query_name].splitlines()
        if line.startswith(_USES_DIRECTIVE)
    ]
    direct_deps = [
        entry.strip() for directive in directives for entry in directive.split(",")
    ]
    return list(
        dict.fromkeys(
            [
                *(name for dep in direct_deps for name in _resolve_dependencies(dep)),
                query_name,
            ]
        )
    )
