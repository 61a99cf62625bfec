"""Reference SQL for the queries, in DuckDB's dialect, used to validate their results on small datasets.

``sql/<name>.sql`` implements the query of that name over views named after the tables. A ``$other`` placeholder
expands to the statement named ``other`` as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files

SQL_DIR = files(__package__) / "sql"


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Load a SQL statement and recursively expand its placeholders into subqueries."""
    return re.sub(
        r"\$([a-z]\w+)",
        lambda match: f"(\n{render_statement(match[1])})",
        (SQL_DIR / f"{name}.sql").read_text(),
    )
