"""Reference SQL (DuckDB dialect) stating what each named query returns.

Each ``sql/<query>.sql`` file is a SELECT over the lake's tables, registered as
views under their table names; it may use the shared views in ``sql/shared``
(current landings, unified raw rows, daily bars, indicators, listing parts,
arrival receipts, run durations), which are prepended as common table
expressions. The queries use the same default parameters as ``defaults``.
Approximate queries have no reference SQL: their bounds are checked directly.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED_DIR = SQL_DIR / "shared"
# Shared views in dependency order.
SHARED_ORDER = ["current_landed", "raw_rows", "raw_rows_stored", "daily_agg", "daily_bars",
                "indicators", "listing_parts", "receipts", "run_durations"]


def _shared_sql(name: str) -> str:
    return (SHARED_DIR / f"{name}.sql").read_text()


def _uses(sql: str, name: str) -> bool:
    return re.search(rf"\b(FROM|JOIN)\s+{name}\b", sql) is not None


def _needed(sql: str) -> list[str]:
    wanted: set[str] = set()
    frontier = [sql]
    while frontier:
        text = frontier.pop()
        for name in SHARED_ORDER:
            if name not in wanted and _uses(text, name):
                wanted.add(name)
                frontier.append(_shared_sql(name))
    return [n for n in SHARED_ORDER if n in wanted]


def oracle_query(name: str) -> str:
    """Complete reference SQL for query ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    shared = _needed(body)
    if not shared:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_shared_sql(n).strip()}\n)" for n in shared)
    # A query with table expressions of its own goes on from the shared ones.
    return f"WITH {ctes},\n{body[5:]}" if body.startswith("WITH ") else f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    return {p.stem: oracle_query(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
