"""Reference DuckDB SQL that defines each query's expected result for the tests.

Each package keeps its statements in ``sql/``, one file per result. They favor readability over
scalability, and a statement can select from another by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_load_statements())


@cache
def _resolve_dependencies(name: str) -> list[str]:
    tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_statements()[name])
    dependencies = [
        dep
        for table in tables
        if table in _load_statements()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def compose_query(name: str) -> str:
    """Combine a statement and its dependencies as CTEs in a single query over the catalog."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_statements()[dep]})" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
