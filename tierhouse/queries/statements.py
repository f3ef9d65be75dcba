"""DuckDB reference SQL that the tests compare query results against.

The statements are stored in ``sql/``, one file per result. Within a file, ``@name`` expands to
another file's SQL in parentheses, and ``@name(x)`` also replaces that file's ``$input`` with ``x``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"@(\w+)(?:\((\w+)\))?")


def render_duckdb_sql(name: str, argument: str | None = None) -> str:
    """Expand includes into a self-contained statement over views named after the input tables."""
    sql = (
        (_SQL_DIR / f"{name}.sql")
        .read_text(encoding="utf-8")
        .replace("$input", argument or "")
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_duckdb_sql(*match.groups())})", sql
    )


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL; approximations and ML models do not."""
    return (_SQL_DIR / f"{name}.sql").is_file()
