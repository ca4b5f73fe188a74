"""Reference SQL (DuckDB dialect) stating what each query returns, one file per query.

The SQL reads the input tables as views named ``play_log``, ``song_records`` and
``landing_lines``. It exists to test the Spark plans, which are written independently.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_HERE = Path(__file__).parent


@lru_cache(maxsize=1)
def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
