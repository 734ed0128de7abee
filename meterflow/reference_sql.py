"""Reference SQL for some queries, written for DuckDB over the same tables registered as
views under their names.  Tests compare the Spark jobs with these statements.  Each
statement sits in a ``.sql`` file beside the operator module it checks."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _load() -> dict[str, str]:
    out: dict[str, str] = {}
    for p in sorted(_HERE.glob("*/*.sql")):
        out[p.stem] = p.read_text()
    return out


QUERIES: dict[str, str] = _load()
