"""Reference SQL of the batch queries, for checking them with an independent engine.

Each query's SQL lives in ``sql/<name>.sql``, written for DuckDB over views
named like the tables (``purchase_feed``, ``trade_feed``, ...).  A first line
``-- from: a, b`` names the other SQL files it reads; :func:`reference_sql`
inlines those as common table expressions so the result runs on its own.
The SQL states each result plainly (whole-table windows and self-joins), so
it is a brute-force twin of the chunked Spark plans, not a copy of them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _source(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _inputs(name: str) -> list[str]:
    first = _source(name).splitlines()[0]
    if not first.startswith("-- from:"):
        return []
    return [part.strip() for part in first[len("-- from:"):].split(",") if part.strip()]


def reference_sql(name: str) -> str:
    """Self-contained SQL for query ``name``, its inputs inlined in dependency order."""
    order: list[str] = []

    def visit(node: str) -> None:
        for dep in _inputs(node):
            visit(dep)
        if node not in order:
            order.append(node)

    visit(name)
    if len(order) == 1:
        return _source(name)
    ctes = ",\n".join(f"{dep} AS (\n{_source(dep)}\n)" for dep in order[:-1])
    return f"WITH {ctes}\nSELECT * FROM (\n{_source(name)}\n) AS result"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
