"""Reference SQL (DuckDB dialect) stating what each query returns.

The files in ``sql/`` restate the warehouse build and the queries directly
in SQL over the raw tables, registered as views under their own names.
Tests run them in DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

# Files that only other statements use.
FRAGMENTS = ("warehouse.sql", "natural_rows.sql")
_SQL = resources.files("firecube.plans") / "sql"


def warehouse_definitions() -> str:
    """The seven warehouse tables as common table expressions."""
    return (_SQL / "warehouse.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql") and p.name not in FRAGMENTS)


def reference_query(name: str) -> str:
    """A complete statement: the warehouse definitions followed by the query."""
    return with_warehouse(_statement(name))


def _statement(name: str) -> str:
    """One file's statement; ``{{other}}`` in it stands for the statement of that file."""
    text = _strip_comments((_SQL / f"{name}.sql").read_text(encoding="utf-8"))
    return re.sub(r"\{\{(\w+)\}\}", lambda m: _statement(m[1]).strip().rstrip(";"), text)


def with_warehouse(body: str) -> str:
    """Prefix a query over the warehouse tables with their definitions."""
    return f"WITH {_strip_comments(warehouse_definitions())}\n{body.strip().rstrip(';')}"


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))
