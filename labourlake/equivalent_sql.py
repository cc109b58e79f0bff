"""Reference queries in DuckDB SQL that the tests use to validate job output.

Each job's query is stored in `sql/<job>.sql` next to its code. It can reference lake tables by name
and the shared common table expressions (CTEs) in `plans/sql/_terms.sql`.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIRS = [files("labourlake.plans") / "sql", files("labourlake.streaming") / "sql"]


def _find_sql_files() -> dict[str, Traversable]:
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in _SQL_DIRS
        for file in sql_dir.iterdir()
    }


def list_jobs_with_sql() -> list[str]:
    """Return the names of the jobs that have an equivalent SQL query."""
    return sorted(name for name in _find_sql_files() if not name.startswith("_"))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to `query` so it can run standalone."""
    return (
        f"{_find_sql_files()['_terms'].read_text('utf-8')}\nSELECT * FROM (\n{query}\n)"
    )


def get_equivalent_sql(job_name: str) -> str:
    """Return the standalone SQL query equivalent to a job run with its default settings."""
    return prepend_shared_ctes(_find_sql_files()[job_name].read_text("utf-8"))
