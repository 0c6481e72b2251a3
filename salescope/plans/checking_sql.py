"""Plain-SQL statements of job results, for checking the jobs.

Each ``<name>.sql`` file in this folder is a SELECT over the input tables
(registered as views under their table names).  A file may start with
``-- uses: a, b`` to build on other files: those are prepended as common
table expressions, in dependency order.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _body(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _deps(name: str) -> list[str]:
    m = _USES.search(_body(name))
    return [d.strip() for d in m.group(1).split(",")] if m else []


def statement(name: str) -> str:
    """Complete SQL for ``name`` with its dependencies inlined as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _deps(n):
            visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_strip_comments(_body(n)).strip().rstrip(';')}\n)" for n in order[:-1]]
    body = _strip_comments(_body(name)).strip().rstrip(";")
    if not ctes:
        return body
    if re.match(r"(?i)^with\s", body):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
