"""The jobs: each is a function from input DataFrames (and parameters) to a DataFrame.

``cardflow/plans/sql`` holds DuckDB statements that state, over the same
tables registered as views, what several jobs return; the test suite
compares the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement ``sql/<name>.sql`` describing a job's result."""
    return resources.files("cardflow.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")
