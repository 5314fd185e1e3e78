"""DuckDB statements that restate some job results in plain SQL.

Each ``<job>.sql`` file lies beside the code of the job it restates and
reads the raw tables as views named after them.  Tests run both and
compare; the statements are never used by the jobs themselves.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent


def statements() -> dict[str, str]:
    """job name -> SQL text, for every .sql file in the package."""
    return {p.stem: p.read_text() for p in sorted(PACKAGE.rglob("*.sql"))}
