"""Registry of entry points, used by the CLI and the tests."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from bankspark import streaming
from bankspark.plans import analytics, maintenance, quality, reports, requests, rules

EntryPoint = Callable[..., DataFrame]

PACKAGES = (reports, requests, rules, maintenance, quality, analytics, streaming)


def entry_points() -> dict[str, EntryPoint]:
    """Return all reports, batch jobs and streaming jobs, keyed by name."""
    return {
        name: getattr(package, name) for package in PACKAGES for name in package.__all__
    }


def equivalent_sql(entry_point: EntryPoint) -> str | None:
    """Return the DuckDB query over the raw tables that matches the entry point's default result, or None if there is none."""
    package = entry_point.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{entry_point.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
