"""Reference implementations of the queries in DuckDB SQL, for tests to compare results against.

Each statement is in the ``sql`` folder next to the corresponding code, and can include another
statement with ``{{name}}``. The statements favour clarity over speed.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the named SQL statement, expanding includes recursively."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_statement(match[1]), sql)
