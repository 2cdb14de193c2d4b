"""DuckDB SQL statements stating what a query returns, used to test the Spark jobs.

Each ``<query>.sql`` file lies beside the code of its query (``sources/sql``,
``operators/sql``) and reads the project's tables by name. Files that read the
current panel refer to it as ``panel``; the definition from
``panel_current.sql`` is put in front as a common table expression. A line
``-- uses: a, b`` makes the results of statements ``a`` and ``b`` available
under those names the same way; files whose name starts with ``_`` are such
shared steps, not queries of their own.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))
_FOLDERS = (os.path.join(_HERE, "sources", "sql"), os.path.join(_HERE, "operators", "sql"))


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def _uses(text: str) -> list[str]:
    names: list[str] = []
    for ln in text.splitlines():
        m = re.match(r"\s*--\s*uses:\s*(.*)$", ln)
        if m:
            names += [n.strip() for n in m.group(1).split(",") if n.strip()]
    return names


def _files() -> dict[str, str]:
    out = {}
    for folder in _FOLDERS:
        for name in sorted(os.listdir(folder)):
            if name.endswith(".sql"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    out[name[:-4]] = fh.read()
    return out


def _with_steps(steps: list[tuple[str, str]], body: str) -> str:
    if not steps:
        return body
    head = "WITH " + ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in steps)
    if re.match(r"(?i)^with\b", body):
        return head + ",\n" + body[4:].lstrip()
    return head + "\n" + body


def compose(body: str, panel_sql: str, used: list[tuple[str, str]] | None = None) -> str:
    """Put the current panel and the used statements in front of ``body``."""
    steps = list(used or [])
    text = body + "".join(sql for _, sql in steps)
    if re.search(r"\bpanel\b", text):
        steps.insert(0, ("panel", panel_sql))
    return _with_steps(steps, body)


def _resolve(name: str, files: dict[str, str], seen: list[str]) -> list[tuple[str, str]]:
    """Statements ``name`` uses, dependencies first, each once."""
    order: list[tuple[str, str]] = []
    for dep in _uses(files[name]):
        if dep in seen:
            continue
        seen.append(dep)
        order += _resolve(dep, files, seen)
        order.append((dep, _body(files[dep])))
    return order


def sql_statements() -> dict[str, str]:
    """Query name to runnable DuckDB SQL over tables registered under their names."""
    files = _files()
    panel_sql = _body(files["panel_current"])
    out = {}
    for name, text in files.items():
        if name.startswith("_"):
            continue
        out[name] = compose(_body(text), panel_sql, _resolve(name, files, [name]))
    return out
