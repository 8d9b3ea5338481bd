"""Reference SQL of the jobs, for checking them with an independent engine.

Each ``<job>.sql`` file beside a job's module (``orderlens/plans`` or
``orderlens/streaming``) states in plain SQL (DuckDB dialect, tables as views
under their stored names) what the job of the same name returns.  Files may
start with ``-- uses: <fragment>`` lines; the named fragments
(``_<fragment>.sql`` in ``orderlens/plans``, lists of common table expressions)
are put in front, so the typed orders and the wide table are written once.
"""

from __future__ import annotations

import os
import re

PLANS_DIR = os.path.dirname(__file__)
SQL_DIRS = [PLANS_DIR, os.path.join(os.path.dirname(PLANS_DIR), "streaming")]


def _read(name: str) -> str:
    for folder in SQL_DIRS:
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path, encoding="utf-8") as fh:
                return fh.read()
    raise FileNotFoundError(f"{name}.sql")


def reference_sql(job: str) -> str:
    """Full SQL text of one job, with its fragments in front."""
    body = _read(job)
    uses = re.findall(r"^-- uses: (\w+)\s*$", body, flags=re.M)
    if not uses:
        return body
    ctes = []
    for frag in _expand(uses):
        ctes.append(_read(f"_{frag}").strip().rstrip(","))
    body = re.sub(r"^-- uses: \w+\s*$\n?", "", body, flags=re.M).strip()
    if body.upper().startswith("WITH "):
        body = body[5:]
        return "WITH " + ",\n".join(ctes) + ",\n" + body
    return "WITH " + ",\n".join(ctes) + "\n" + body


def _expand(names: list[str]) -> list[str]:
    order: list[str] = []
    for name in names:
        deps = re.findall(r"^-- uses: (\w+)\s*$", _read(f"_{name}"), flags=re.M)
        for dep in _expand(deps):
            if dep not in order:
                order.append(dep)
        if name not in order:
            order.append(name)
    return order


def jobs_with_reference_sql() -> list[str]:
    return sorted(f[:-4] for folder in SQL_DIRS for f in os.listdir(folder)
                  if f.endswith(".sql") and not f.startswith("_"))
