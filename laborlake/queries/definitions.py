"""Load the queries' companion SQL definitions and assemble them into complete statements."""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_files(extra_dirs: Sequence[Path] = ()) -> dict[str, Path]:
    """Return the paths of the SQL files in this package and ``extra_dirs``, keyed by file stem."""
    return {
        path.stem: path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    }


def sql_definition(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Return the query in ``<name>.sql`` with its ``-- uses:`` dependencies recursively included as CTEs."""
    sql_paths = sql_files(extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_paths[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
