"""Reference implementations of the queries in DuckDB SQL.

Each package keeps these statements in its ``sql`` directory, one file per query, over views named
after the input tables. They use the simplest form, with unpartitioned windows and row-level joins,
so they serve as specifications and as an independent test oracle. A ``${name}`` placeholder expands
to another query's SQL or to a shared fragment from ``sql/shared``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_SHARED_SQL_FILES = {
    path.stem: path for path in Path(__file__).parent.glob("*/sql/shared/*.sql")
}


def has_sql_statement(name: str) -> bool:
    """Check whether a query has reference SQL. Models and sketches have no exact equivalent."""
    return name in _SQL_FILES


def load_sql_statement(name: str) -> str:
    """Load a query's SQL, recursively expanding ``${name}`` placeholders."""
    template = (_SQL_FILES | _SHARED_SQL_FILES)[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: "\n" + load_sql_statement(match[1]), template
    )
