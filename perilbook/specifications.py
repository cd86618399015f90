"""Reference SQL queries that specify the expected output of each job.

A job's ``.sql`` file is located next to its module. It is written for DuckDB over the extract
tables, as of ``STATEMENT_DATE``, and favors clarity over speed. The tests compare each job's output
against it. A ``{{name}}`` placeholder expands to the query of that name.
"""

import re
from datetime import date
from functools import cache
from pathlib import Path

STATEMENT_DATE = date(2024, 6, 1)

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_specification(name: str) -> bool:
    """Return whether a reference query with this name exists. Estimates and models have none."""
    return name in _SQL_FILES


@cache
def specification(name: str) -> str:
    """Return the named query with its placeholders recursively expanded into subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{specification(match[1])})", sql)
