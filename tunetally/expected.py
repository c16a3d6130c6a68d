"""Reference DuckDB queries for the jobs. They document each job's output and provide expected results for the tests.

The query for ``package.module.job`` is ``package/sql/job.sql``. ``${name}`` includes ``name.sql`` from the
same directory, and ``${other/name}`` from the ``sql`` directory of another package.
"""

import re
from collections.abc import Callable
from importlib import resources


def get_expected_sql(job: Callable) -> str:
    """Return the reference query for ``job`` with default options. It runs against views of the store's tables."""
    return read_sql(job.__module__.split(".")[1], job.__name__)


def read_sql(package: str, name: str) -> str:
    """Read ``package/sql/name.sql`` and recursively expand its includes."""
    template = (
        resources.files("tunetally") / package / "sql" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(?:(\w+)/)?(\w+)\}",
        lambda match: read_sql(match[1] or package, match[2]),
        template,
    )
