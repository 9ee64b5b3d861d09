"""Reference SQL, for DuckDB, of the queries whose result SQL can state.

Each ``sql/<query>.sql`` file reads the input tables as views named like the
tables (``raw_stops``, ``wrap_overrides``, ...).  Shared steps of the
preprocessing are written once in ``sql/_legs.sql`` as common table
expressions, which each file that needs them starts with ``-- uses: legs``.
The test suite runs both sides and compares them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE_MARK = "-- uses: legs"


def _prelude() -> str:
    return (SQL_DIR / "_legs.sql").read_text()


def oracle_query(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    if text.startswith(PRELUDE_MARK):
        body = text[len(PRELUDE_MARK):].lstrip("\n")
        joiner = "\n" if body.lstrip().upper().startswith("SELECT") else ",\n"
        return _prelude().rstrip() + joiner + body
    return text


def oracle_queries() -> dict[str, str]:
    return {p.stem: oracle_query(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
