"""Reference SQL definitions of the query results, in DuckDB's dialect.

Each package stores them in its ``sql`` directory, one file per result. They specify the expected output without
regard for scalability, and the tests compare the Spark jobs against them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

_PACKAGE_FOLDER = Path(__file__).parent


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return {path.stem for path in _PACKAGE_FOLDER.rglob("*.sql")}


def build_definition_query(name: str, extra_dirs: Iterable[Path] = ()) -> str:
    """Build the query for definition ``name`` over the raw tables, including its dependencies as CTEs."""
    paths = {
        path.stem: path
        for directory in (_PACKAGE_FOLDER, *extra_dirs)
        for path in directory.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = paths[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"(?:FROM|JOIN)\s+(\w+)", body):
            if dependency in paths and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{body})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
