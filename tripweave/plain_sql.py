"""Reference SQL queries for validating job results in DuckDB.

Each query is in the `sql` folder next to the code it mirrors. A line such as
`-- uses: calls, stop_positions` declares dependencies on other queries, which are included as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _read_sql(name: str) -> str:
    return _FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep for line in _USES.findall(_read_sql(name)) for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            n for dep in direct_deps for n in [*_resolve_dependencies(dep), dep]
        )
    )


def exists(name: str) -> bool:
    return name in _FILES


def build_statement(name: str) -> str:
    """Build the self-contained query for `name`, which reads input tables by their own names."""
    ctes = [
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in [*_resolve_dependencies(name), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
