"""Reference SQL queries that define each job's expected output.

Each query is named after its job and stored in the ``sql`` directory next to the job's module. Queries
use the DuckDB dialect, are not tuned for scale, and exist so that tests can compare jobs against them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_job_sql(job: Callable) -> str | None:
    """Return the reference query for ``job``, or None for jobs with no SQL equivalent, such as fitted models."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
