"""Reference SQL statements that state what a query returns, for checking it.

Each ``<query>.sql`` file sits beside the module that implements the query and
is written for DuckDB over the package's tables registered as views under their
own names, with the query's default parameters spelled out.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` from the package, raising KeyError when there is none."""
    matches = sorted(_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(name)
    return matches[0].read_text()


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in _ROOT.rglob("*.sql"))
