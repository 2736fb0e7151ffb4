"""Unoptimized reference implementations of the queries in DuckDB SQL.

These are independent of the Spark plans: they use pairwise joins and per-month scans that the
plans avoid. The tests compare the results of both; no job runs this SQL.

A file's first line may declare dependencies, as in ``-- uses: spans, span_months``, which are
included as CTEs. A placeholder such as ``{banded}`` inlines the named file as a subquery; that
file documents which table it expects the enclosing query to define.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)


def has_definition(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates, models and narratives do not."""
    return _SQL_DIR.joinpath(f"{name}.sql").is_file()


def load_definition(name: str) -> str:
    """Build the query as a single SQL statement over views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _render_sql(cte_name)
        uses_match = re.match(r"-- uses: (.*)", sql)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"


def _render_sql(name: str) -> str:
    template = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{_render_sql(match[1])})", template
    )
