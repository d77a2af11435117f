"""Reference SQL for queries whose result SQL can state exactly.

Each ``<query>.sql`` file beside the operator code computes, in plain SQL
over the input tables (registered as views under their table names), what the
query of the same name returns.  The test suite runs them in DuckDB and
compares with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_ROOT.rglob("*.sql"))}
