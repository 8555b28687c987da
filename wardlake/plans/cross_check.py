"""Independent DuckDB SQL reference queries for each job's result with default parameters."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_VIEWS_NAME = "shared_views"


def list_jobs_with_sql() -> list[str]:
    """List the jobs that have an exact SQL equivalent."""
    names = (file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())
    return sorted(name for name in names if name != _SHARED_VIEWS_NAME)


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text("utf-8")


def with_shared_views(query: str) -> str:
    """Combine a query with the shared typed views into a single SQL statement."""
    return f"{_read(_SHARED_VIEWS_NAME)}SELECT * FROM (\n{query})"


def build_duckdb_sql(job_name: str) -> str:
    """Return a SQL statement that computes a job's result from views named after the tables."""
    return with_shared_views(_read(job_name))
