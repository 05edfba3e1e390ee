"""Reference SQL queries that define the jobs' expected output independently of Spark."""

import inspect
from collections.abc import Callable
from pathlib import Path


def load_expected_sql(job: Callable) -> str | None:
    """Return the DuckDB reference query stored next to ``job``'s module, or None if absent.

    Approximate and predictive jobs have no reference query. The query expects each input table
    to be registered as a view of the same name.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
