"""Reference SQL implementations of the jobs and reports.

Each package stores them in its `sql` directory, named after the function. They run on DuckDB over
the input tables and favour clarity over scale. The tests compare the Spark results against them.
"""

from __future__ import annotations

from pathlib import Path


def load_sql_statements() -> dict[str, str]:
    """Load the reference SQL statements, keyed by file stem."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text() for path in files}
