"""DuckDB reference queries over the input tables, used by the tests to verify the output of some jobs."""

from importlib import resources


def get_statement(name: str, turns: str = "conversations") -> str:
    """Load the named SQL statement. Conversation queries read from ``turns``, a table name or subquery."""
    return (
        resources.files(__name__)
        .joinpath(f"{name}.sql")
        .read_text(encoding="utf-8")
        .replace("{turns}", turns)
    )
