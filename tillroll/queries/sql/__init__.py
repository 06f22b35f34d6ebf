"""DuckDB reference SQL for the queries, written for clarity rather than scale.

Statements read the input tables through views of the same names. ``@name`` inlines ``name.sql``
as a subquery, and ``@name(other)`` also binds that subquery's ``@input`` placeholder to a table
or another statement.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"@(\w+)(?:\((@?\w+)\))?")


def names() -> set[str]:
    """Return the names of all SQL statements in this package."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in filenames if name.endswith(".sql")}


def render_statement(name: str, source: str | None = None) -> str:
    """Return the named SQL statement with all includes expanded recursively."""

    def expand_include(match: re.Match) -> str:
        include_name, argument = match.groups()
        if include_name == "input":
            return source
        return f"({render_statement(include_name, argument and _INCLUDE_PATTERN.sub(expand_include, argument))})"

    return _INCLUDE_PATTERN.sub(
        expand_include, (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    )
