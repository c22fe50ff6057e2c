"""Reference SQL kept beside the queries it states.

Each ``.sql`` file under a subpackage's ``sql`` folder is a DuckDB-dialect statement over the
input tables registered as views under their own names. The test-suite runs it and compares
its rows with the DataFrame query of the same name.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """Text of the reference statement ``name`` found in any ``<subpackage>/sql`` folder."""
    for path in sorted(_ROOT.glob(f"*/sql/{name}.sql")):
        return path.read_text()
    raise KeyError(f"no reference SQL named {name!r}")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _ROOT.glob("*/sql/*.sql"))
