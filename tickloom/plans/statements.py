"""Reference DuckDB SQL for each exact query, written against the same tables.

The statements prioritize clarity and correctness over speed, and the tests validate the Spark queries
against them. Each is stored next to its query as ``<query name>.sql``. A ``-- uses: a, b`` directive
includes ``shared/a.sql`` and ``shared/b.sql`` as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PLANS_DIR / "shared"


def load_sql_statements() -> dict[str, str]:
    """Load all reference SQL statements with their shared CTEs, keyed by query name."""
    sql_files = sorted(
        path for path in _PLANS_DIR.glob("*/*.sql") if path.parent != _SHARED_SQL_DIR
    )
    return {path.stem: prepend_shared_ctes(path.read_text()) for path in sql_files}


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on, directly or transitively."""
    ctes = _find_referenced_ctes(statement)
    if not ctes:
        return statement
    cte_definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{statement})"


def _find_referenced_ctes(statement: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for cte_names in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for name in cte_names.split(", "):
            cte_sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text()
            ctes |= _find_referenced_ctes(cte_sql) | {name: cte_sql}
    return ctes
