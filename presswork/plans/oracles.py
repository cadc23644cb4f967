"""Reference SQL for some queries: DuckDB SQL over the raw tables, registered
as views under their table names. Each ``<query>.sql`` file beside the plan
modules states what that query returns; the tests compare the Spark result
with it."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(HERE.glob("*.sql"))}


ORACLE_SQL = load()
