"""The jobs and reports over the lab's tables.

Functions named after a report take ``(spark, data_dir)``, read the data set's tables from that
folder and return a lazy DataFrame. ``run_*`` functions are the jobs: they take their inputs and
output locations as arguments and write tables."""

from importlib import resources


def reference_sql(name: str) -> str:
    """SQL (DuckDB dialect, tables as views named after them) stating what a report returns;
    used by the tests as an independent statement of each result."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
