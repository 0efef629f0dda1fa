"""DataFrame -> DataFrame operators of the labelling, cleaning and audit jobs."""

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what the job ``name`` returns, from ``sql/<name>.sql``.

    These statements are test oracles over the same tables registered as
    views; the jobs themselves never run them.
    """
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()
