"""Reference SQL for each query's expected result, which the tests run in DuckDB.

Each statement is named after its query and stored in the `sql` folder next to the query's code.
A `{{name}}` placeholder expands to an entry in `COLUMN_LISTS` or to another statement as a subquery.
"""

import json
import re
from pathlib import Path

from docketry.schema import HEADER_COLUMNS, LINE_COLUMNS

COLUMN_LISTS = {
    "header_columns": ", ".join(HEADER_COLUMNS),
    "line_columns": ", ".join(LINE_COLUMNS),
    "header_shape": json.dumps(dict.fromkeys(HEADER_COLUMNS, "VARCHAR")),
    "line_shape": json.dumps(dict.fromkeys(LINE_COLUMNS, "VARCHAR")),
}

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the named SQL statement with all placeholders expanded."""
    return expand_placeholders(SQL_FILES[name].read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Expand the `{{name}}` placeholders in `sql`."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: _resolve_placeholder(match[1]), sql)


def _resolve_placeholder(name: str) -> str:
    return COLUMN_LISTS.get(name) or f"({load_statement(name)})"
