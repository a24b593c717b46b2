"""Reference SQL for the reports, used to test the Spark plans.

Each report module keeps, beside its code, one DuckDB ``.sql`` file per query,
named after the query.  A file may read the warehouse tables by name and the
results of other queries by their names; it declares the latter on a first line
``-- uses: name, name``.  :func:`reference_sql` expands those into common table
expressions.  A used query without SQL of its own must be given as a table;
:func:`given_tables` names those.
"""

from __future__ import annotations

import os
import re

_PLANS = os.path.join(os.path.dirname(__file__), "plans")
_USES = re.compile(r"^--\s*uses:\s*(.*)$", re.MULTILINE)


def _index(extra_dirs: tuple[str, ...] = ()) -> dict[str, str]:
    found = {}
    for top in (_PLANS, *extra_dirs):
        for root, _dirs, files in os.walk(top):
            for f in files:
                if f.endswith(".sql"):
                    found[f[:-4]] = os.path.join(root, f)
    return found


def _body(path: str) -> tuple[list[str], str]:
    with open(path, encoding="utf-8") as fh:
        text = fh.read().strip().rstrip(";")
    m = _USES.search(text)
    uses = [u.strip() for u in m.group(1).split(",") if u.strip()] if m else []
    return uses, text


def available() -> list[str]:
    return sorted(_index())


def given_tables(name: str, extra_dirs: tuple[str, ...] = ()) -> set[str]:
    """Queries that the SQL of ``name`` uses, directly or not, and that have no SQL themselves."""
    index = _index(extra_dirs)
    if name not in index:
        return {name}
    return {t for u in _body(index[name])[0] for t in given_tables(u, extra_dirs)}


def reference_sql(name: str, extra_dirs: tuple[str, ...] = ()) -> str:
    """DuckDB SQL for ``name``, the SQL of the queries it uses inlined as CTEs.

    ``extra_dirs`` adds folders of further ``.sql`` files that may use the
    library's queries.
    """
    index = _index(extra_dirs)
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"cyclic reference SQL: {' -> '.join(stack + (n,))}")
        uses, _ = _body(index[n])
        for u in uses:
            if u in index:
                visit(u, stack + (n,))
        order.append(n)

    visit(name, ())
    deps = order[:-1]
    _, main = _body(index[name])
    if not deps:
        return main
    ctes = ",\n".join(f"{d} AS (\n{_body(index[d])[1]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{main}\n) AS _result"
