"""Reference SQL (DuckDB dialect) stating what several queries return, for testing them.

Each ``sql/<query>.sql`` file computes the query's result directly from the
landed tables, registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in _FOLDER.glob("*.sql"))


def text(name: str) -> str:
    return (_FOLDER / f"{name}.sql").read_text()
