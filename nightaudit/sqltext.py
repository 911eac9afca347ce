"""Reference SQL in DuckDB's dialect, used to cross-check query results on a second engine.

Each statement lives in the ``sql`` folder next to its query and can select from another statement by file name. A
directive such as ``-- use winter_days for window_days`` overrides a referenced statement or input table throughout.
"""

from __future__ import annotations

import re
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)")
_TABLE_OVERRIDE_PATTERN = re.compile(r"^-- use (\w+) for (\w+)$", re.MULTILINE)


def find_sql_files(root: Path = Path(__file__).parent) -> dict[str, Path]:
    """Return the SQL files of the packages under ``root``, keyed by file stem."""
    return {file.stem: file for file in sorted(root.glob("*/sql/*.sql"))}


def build_statement(name: str, files: dict[str, Path] | None = None) -> str:
    """Build the named statement with its dependencies inlined as CTEs, so it reads only the input tables."""
    files = files or find_sql_files()
    overrides = {
        old: new
        for new, old in _TABLE_OVERRIDE_PATTERN.findall(files[name].read_text())
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        active_overrides = {
            old: new for old, new in overrides.items() if new != cte_name
        }
        sql = _TABLE_NAME_PATTERN.sub(
            lambda m: f"{m[1]} {active_overrides.get(m[2], m[2])}",
            files[cte_name].read_text(),
        )
        for _, dependency in _TABLE_NAME_PATTERN.findall(sql):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
