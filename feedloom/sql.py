"""SQL statements of what several jobs return, over the input tables registered as views.

They are written for DuckDB and serve as independent checks of the DataFrame jobs; each lives in
``feedloom/sql/<job>.sql`` beside this module.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql_statements"


def library_sql() -> dict[str, str]:
    """Job name -> SQL text, for every statement file present."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
