"""Reference SQL for the queries whose result SQL can state exactly.

Each ``<query>.sql`` file beside this module is DuckDB SQL over the
project's tables registered as views under their own names (``wiki_lines``,
``page_edits``, ``saved_state``, ...).  The tests run it next to the Spark
query and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
