"""Register the temporary views and functions that a SQL statement depends on."""

import inspect
import re
from datetime import date
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from bankspark.functions.dates import BUSINESS_DATE
from bankspark.plans import reports
from bankspark.sources.bank import Bank, Source

# SQL functions that expose date parameters to views: function name -> (parameter name, default).
_DATE_FUNCTIONS = {
    "as_of": ("as_of", BUSINESS_DATE),
    "period_start": ("first_day", date(2023, 6, 22)),
    "period_end": ("last_day", date(2025, 12, 31)),
}


def run_sql(
    spark: SparkSession, source: Source, statement: str, **parameters: object
) -> DataFrame:
    """Run Spark SQL that may reference any table in ``source``, any report, or any of the ``definitions``.

    Only the statement's dependencies are registered, as session-scoped temporary objects. Feeds are
    deduplicated. Each report receives the subset of ``parameters`` that it accepts.
    """
    bank = Bank.open(spark, source)
    report_params = {
        name: inspect.signature(getattr(reports, name)).parameters
        for name in reports.__all__
    }
    if unknown_params := set(parameters).difference(*report_params.values()):
        raise TypeError(f"no report takes {', '.join(sorted(unknown_params))}")
    ddl_by_name = dict(definitions())
    for name, (parameter, default) in _DATE_FUNCTIONS.items():
        day = parameters.get(parameter, default)
        ddl_by_name[name] = (
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}() RETURN DATE '{day:%Y-%m-%d}'"
        )
    visited = set()

    def register_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", sql.lower()):
            if name in visited:
                continue
            visited.add(name)
            if name in ddl_by_name:
                register_dependencies(ddl_by_name[name])
                spark.sql(ddl_by_name[name])
            elif name in report_params:
                kwargs = {
                    key: value
                    for key, value in parameters.items()
                    if key in report_params[name]
                }
                getattr(reports, name)(spark, bank, **kwargs).createOrReplaceTempView(
                    name
                )
            elif name in bank.table_names:
                bank.whole_rows(name).createOrReplaceTempView(name)

    register_dependencies(statement)
    return spark.sql(statement)


@cache
def definitions() -> dict[str, str]:
    """Return the DDL statements in this package's SQL files, keyed by view or function name."""
    sql_files = [
        file
        for file in resources.files(__package__).iterdir()
        if file.name.endswith(".sql")
    ]
    script = re.sub(
        r"--.*",
        "",
        "".join(
            file.read_text(encoding="utf-8") for file in sorted(sql_files, key=str)
        ),
    )
    statements = re.finditer(r"CREATE OR REPLACE TEMPORARY \w+ (\w+)[^;]+", script)
    return {statement[1]: statement[0] for statement in statements}
