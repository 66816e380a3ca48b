"""Reference SQL: DuckDB statements of what each query returns.

``warehouse.sql`` states the build as named subqueries over the raw
extracts; each ``<query>.sql`` is the statement of one query over those
names. Tests run the composed statement in DuckDB against the same Parquet
files and compare with the DataFrame result.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

HERE = Path(__file__).parent


@cache
def _read(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "warehouse")


def reference_sql(name: str) -> str:
    """The complete statement for query ``name``."""
    body = _read(name).strip().rstrip(";")
    prelude = _read("warehouse").strip()
    if body[:4].upper() == "WITH":
        return f"WITH {prelude},\n{body[4:].lstrip()}"
    return f"WITH {prelude}\n{body}"
