"""Query plans of the warehouse, as DataFrame functions.

Some queries also have reference SQL beside their code (``<name>.sql``, DuckDB
dialect, over the raw extracts registered as views under their own names).
The tests compare each of those queries with its reference SQL.  A file that
starts with ``-- uses: a, b`` reads other reference queries, which
`reference_sql` inlines as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def reference_sql(name: str) -> str:
    """The reference SQL of `name` with the queries it uses inlined as CTEs."""
    ordered: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses((_HERE / f"{n}.sql").read_text()):
            if dep not in ordered:
                visit(dep)
                ordered.append(dep)

    visit(name)
    body = (_HERE / f"{name}.sql").read_text()
    if not ordered:
        return body
    if any(line.strip().upper().startswith("WITH ") for line in body.splitlines()[:5]):
        body = f"SELECT * FROM (\n{body}\n)"
    ctes = ",\n".join(f"{dep} AS (\n{(_HERE / f'{dep}.sql').read_text().strip()}\n)" for dep in ordered)
    return f"WITH {ctes}\n{body}"
