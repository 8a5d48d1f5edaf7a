"""Reference SQL specs for validating query results with DuckDB.

Each package keeps one file per query in its ``sql`` directory. A spec reads the source tables and any other specs
listed in its ``-- uses:`` header. Columns with implementation-defined values, such as surrogate keys, are listed in
the ``-- omits:`` header instead of being computed.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def build_sql_spec(name: str) -> str:
    """Build a self-contained SQL query for ``name`` over the source tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_spec(name: str, require_all_columns: bool = False) -> bool:
    """Return whether a spec exists for ``name``. With ``require_all_columns``, it must not omit any column."""
    return name in _load_sql_files() and not (
        require_all_columns and get_omitted_columns(name)
    )


def get_omitted_columns(name: str) -> list[str]:
    """Return the query's columns that its spec does not compute."""
    return _parse_header_list(name, "omits")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _parse_header_list(name: str, header: str) -> list[str]:
    match = re.search(rf"^-- {header}: (.*)$", _load_sql_files()[name], re.MULTILINE)
    return match[1].split(", ") if match else []


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    dependencies = (
        dep
        for direct_dep in _parse_header_list(name, "uses")
        for dep in _resolve_dependencies(direct_dep)
    )
    return list(dict.fromkeys([*dependencies, name]))
