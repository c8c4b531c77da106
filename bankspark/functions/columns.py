"""General-purpose column expression helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column by its keyword, for use in ``select`` and ``agg``."""
    return [to_column(column).alias(name) for name, column in columns.items()]


def status_is(*statuses: str) -> Column:
    """Check whether ``status`` is one of the given values."""
    return col("status").isin(*statuses)


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def any_null(*columns: str) -> Column:
    """Check whether any of the columns is null."""
    return expr(" OR ".join(f"{column} IS NULL" for column in columns))


def first_matching_label(*, otherwise: str, **cases: Column) -> Column:
    """Return the keyword of the first true condition, or ``otherwise`` if none matches."""
    (label, condition), *remaining_cases = cases.items()
    result = when(condition, label)
    for label, condition in remaining_cases:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def map_lookup(mapping: dict, key: ColumnOrName) -> Column:
    """Look up the key in a small literal map, returning null if it is missing."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def nullify_unless(condition: Column, *columns: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that sets the columns to null unless the condition is true."""
    return {column: when(condition, col(column)) for column in columns}


def explode_distinct_pair(first: str, second: str) -> Column:
    """Emit one row for ``first``, and another for ``second`` if both are non-null and they differ."""
    is_distinct = col(second) != col(first)
    return explode(when(is_distinct, array(first, second)).otherwise(array(first)))


def matching_labels(**conditions: Column) -> Column:
    """Return an array of the keywords whose conditions are true."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return array_compact(array(*labels).cast("array<string>"))
