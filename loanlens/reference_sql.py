"""Reference SQL kept beside the code it describes.

Some queries have a plain SQL statement of their result, written for DuckDB
over views named after the four tables. The statements serve as independent
checks of the Spark jobs; they live next to the module that computes the
query, as ``<query>.sql``.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_path(name: str) -> Path:
    """Path of the reference SQL named ``name``; raises when there is none."""
    found = sorted(_ROOT.glob(f"*/{name}.sql"))
    if not found:
        raise FileNotFoundError(f"no reference SQL named {name}")
    return found[0]


def reference_sql(name: str) -> str:
    return sql_path(name).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of every query with reference SQL."""
    return sorted(p.stem for p in _ROOT.glob("*/*.sql"))
