"""Reference SQL queries that the tests use to verify job output.

Each query is named after its job and stored in the ``sql`` directory next to it. Queries target
DuckDB, with the input tables as views, and favour clarity over speed. ``{{name}}`` expands to
another file's query as a subquery; files starting with an underscore are only used that way.
"""

import re
from functools import cache
from pathlib import Path


def list_checks() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(name for name in _find_sql_files() if not name.startswith("_"))


def load_check_sql(name: str) -> str:
    """Load a job's reference query with all placeholders expanded."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_check_sql(match[1])})", template
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
