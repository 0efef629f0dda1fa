"""Structured Streaming jobs over landed lab files."""

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement stating the final result of the stream job ``name`` (a test oracle)."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()
