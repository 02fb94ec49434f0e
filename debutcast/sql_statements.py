"""Reference queries in plain DuckDB SQL that reproduce the jobs' exact results.

Each file in ``plans/sql`` and ``streaming/sql`` is named after a job and reads the input
tables as views. ``${NAME}`` includes the contents of ``NAME.sql``: another job's statement, or
the common table expressions in ``plans/sql/shared``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE = re.compile(r"\$\{(\w+)\}")


def load_statements() -> dict[str, str]:
    """Return the expanded SQL statement for each job that has one, keyed by job name."""
    return {
        path.stem: expand_includes(_read_sql_files()[path.stem])
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }


def expand_includes(statement: str) -> str:
    """Recursively expand every ``${NAME}`` include in the statement."""
    return _INCLUDE.sub(
        lambda match: expand_includes(_read_sql_files()[match[1]]), statement
    )


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in _PACKAGE_DIR.rglob("*.sql")
    }
