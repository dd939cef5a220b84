"""Reference DuckDB queries that the tests use to verify job output.

A job's SQL equivalent is `sql/<job>.sql` next to its module. It reads the input tables by name and
is written for clarity rather than scale. A `{{name}}` placeholder inlines another such file.
"""

import re
from functools import cache
from pathlib import Path


def has_sql_equivalent(name: str) -> bool:
    """Return whether a job has a reference query, which requires an exactly specified result."""
    return name in _files()


def get_equivalent_sql(name: str) -> str:
    """Return the named query with all placeholders expanded."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{get_equivalent_sql(match[1])}", template
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
