"""Reference SQL statements that state independently what some queries return.

Each statement is a ``.sql`` file beside the code of the query it checks,
written for DuckDB over the raw tables registered as views under their
table names. The test suite runs both and compares the results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def oracle_statements() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
