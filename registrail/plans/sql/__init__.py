"""Reference implementations of the built-in queries in plain DuckDB SQL.

The statements read a data directory's tables by name. They favour readability over speed and
share no code with the Spark jobs, so tests can use them to verify the results independently.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining each ``@other`` file reference as a subquery."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"(?<=\s)@([\w/]+)", lambda match: f"(\n{load_sql(match[1])})", sql)


def list_sql_queries() -> list[str]:
    """List the names of the queries that have a complete SQL reference implementation."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )
