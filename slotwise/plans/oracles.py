"""DuckDB statements of what some jobs return, one ``<job>.sql`` file per job in this folder.

They read the raw tables as views under their table names and serve as
independent checks of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

ORACLE_SQL: dict[str, str] = {
    path.stem: path.read_text(encoding="utf-8") for path in sorted(_HERE.glob("*.sql"))
}
