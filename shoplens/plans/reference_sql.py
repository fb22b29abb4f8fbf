"""Independent DuckDB SQL statements of what the standard reports return.

Each ``sql/<report>.sql`` file states one report over the raw store tables
registered as views under their own names. Shared definitions
(``valid_events``, ``valid_lines``, ``purchase_days``) live in their own files
and are prepended as common table expressions when a statement uses them.
Tests run these statements in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared views in definition order; later ones may use earlier ones.
SHARED_VIEWS = ("valid_events", "valid_lines", "purchase_days", "monthly_kpis", "sessions",
                "order_status", "profile_versions")


def _read(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.strip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _uses(text: str, view: str) -> bool:
    return re.search(rf"\b{view}\b", text) is not None


def reference_sql(name: str) -> str:
    """The full statement for report ``name`` with the shared views it needs."""
    body = _read(name)
    needed: list[str] = []
    pending = [body]
    while pending:
        text = pending.pop()
        for view in SHARED_VIEWS:
            if view != name and view not in needed and _uses(text, view):
                needed.append(view)
                pending.append(_read(view))
    if not needed:
        return body
    ordered = [v for v in SHARED_VIEWS if v in needed]
    ctes = ",\n".join(f"{v} AS (\n{_read(v)}\n)" for v in ordered)
    m = re.match(r"(?is)\s*with\s+(recursive\s+)?", body)
    if m:
        return f"WITH {m.group(1) or ''}{ctes},\n{body[m.end():]}"
    return f"WITH {ctes}\n{body}"


def reports_with_sql() -> list[str]:
    """Names of the reports that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED_VIEWS)
