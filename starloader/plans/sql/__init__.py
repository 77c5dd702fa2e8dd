"""Reference SQL (DuckDB dialect) stating what the reports return, used to test them.

Each file is named for what it computes and reads the extract tables as views under
their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """File stem → SQL text of every reference query in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
