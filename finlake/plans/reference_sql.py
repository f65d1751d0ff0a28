"""Reference SQL for the published tables, used to test the Spark jobs.

Each ``sql/<name>.sql`` file is one SELECT, written independently of the
Spark code from the table's definition, for DuckDB over the landing tables
registered as views under their names.  A file may read other files' results
by name, as if they were views; :func:`reference_sql` inlines those as
common table expressions in dependency order.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _texts() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def names() -> list[str]:
    """Names that have reference SQL."""
    return sorted(_texts())


def _strip(text: str) -> str:
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _mentions(body: str, exclude: str | None = None) -> list[str]:
    return [n for n in _texts() if n != exclude and re.search(rf"\b{re.escape(n)}\b", body)]


def inline_dependencies(body: str, exclude: str | None = None) -> str:
    """Make ``body`` standalone: the named results it reads become common table expressions."""
    body = _strip(body)
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for d in _mentions(_strip(_texts()[n]), n):
            visit(d)
        order.append(n)

    for n in _mentions(body, exclude):
        visit(n)
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_strip(_texts()[d])}\n)" for d in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"


def reference_sql(name: str) -> str:
    """A standalone DuckDB query for ``name`` with its dependencies inlined."""
    return inline_dependencies(_texts()[name], exclude=name)
