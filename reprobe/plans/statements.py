"""Reference implementations of the queries in DuckDB SQL, used to cross-check the Spark code.

Each ``.sql`` file is stored next to its Spark query and assumes the default settings. A
``-- uses: a, b`` line declares the statements that it reads as tables. ``a[x = y]`` evaluates
``a`` with ``y`` substituted for ``x`` and exposes the result as the table ``a_of_y``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_LINE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_DEPENDENCY_PATTERN = re.compile(r"(\w+)(?:\[(\w+) = (\w+)\])?")


def has_statement(name: str) -> bool:
    """Return whether the query has a reference SQL statement."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies as CTEs."""
    return _render_with_ctes(name, {})


def _render_with_ctes(name: str, ctes: dict[str, str]) -> str:
    _add_cte(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _add_cte(name: str, ctes: dict[str, str]) -> None:
    if name in ctes or not has_statement(name):
        return
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    for dependency, original, replacement in _DEPENDENCY_PATTERN.findall(
        " ".join(_USES_LINE_PATTERN.findall(sql))
    ):
        _add_cte(replacement or dependency, ctes)
        if replacement:
            ctes[f"{dependency}_of_{replacement}"] = _render_with_ctes(
                dependency, {original: f"FROM {replacement}"}
            )
    ctes[name] = sql
