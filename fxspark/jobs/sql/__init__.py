"""DuckDB reference queries that compute each job's expected test result from the input tables.

The queries favour readability over performance and share the CTEs in ``stages.sql``.
"""

from importlib.resources import files


def expected_sql(job_name: str) -> str:
    """Return the reference query for the job's output with default parameters."""
    return with_shared_ctes(_read_sql(job_name))


def with_shared_ctes(query: str) -> str:
    """Wrap `query` so that it can reference the shared CTEs."""
    return f"{_read_sql('stages')}SELECT * FROM (\n{query})"


def list_jobs_with_sql() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = (
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return sorted(
        {filename.removesuffix(".sql") for filename in filenames} - {"stages"}
    )


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
