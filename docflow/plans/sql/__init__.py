"""Reference DuckDB queries over the input tables for some of the jobs. Tests compare job output against them."""

from importlib import resources


def get_job_sql(job_name: str) -> str:
    """Return the reference SQL query for a job."""
    return (
        resources.files(__name__)
        .joinpath(f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL query."""
    file_names = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )
