"""Reference implementations of the queries in plain DuckDB SQL.

Each definition specifies a query's result as simply as possible, ignoring scalability. It runs over
views named after the tables, and the tests compare it with the Spark query. A `${name}` placeholder
expands to the definition of that name, as a subquery.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_sql_definition(name: str, folder: Path = SQL_FOLDER) -> str:
    """Load a definition from `folder`, falling back to `SQL_FOLDER`, and expand its placeholders."""
    path = folder / f"{name}.sql"
    sql = (path if path.exists() else SQL_FOLDER / path.name).read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_sql_definition(match[1], folder)})",
        sql,
    )
