"""Inserts, updates and merges, expressed as DataFrame transformations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when

from bankspark.functions.columns import ColumnOrName, is_true, alias_columns
from bankspark.functions.money import zero_if_null
from bankspark.model.constraints import DEFAULTS
from bankspark.model.schemas import COLUMNS
from bankspark.operators.ordered import OrderedGroups


@dataclass(frozen=True)
class StatusRule:
    """A rule that sets the status to ``new_status`` on rows matching ``where``."""

    name: str
    new_status: str
    where: Column


def apply_rules(rows: DataFrame, *rules: StatusRule) -> DataFrame:
    """Apply status rules in order in a single scan. Each rule sees the previous rule's result.

    Adds ``old_status`` and one boolean column per rule, named after it, marking the rows it changed.
    """
    rows = rows.withColumn("old_status", col("status"))
    for rule in rules:
        is_changed = is_true(rule.where) & ~col("status").eqNullSafe(rule.new_status)
        status = when(is_changed, rule.new_status).otherwise(col("status"))
        rows = rows.withColumns({rule.name: is_changed, "status": status})
    return rows


def merge_into(
    target_df: DataFrame, updates_df: DataFrame, on: str, **values: ColumnOrName
) -> DataFrame:
    """Update the target rows that match ``updates_df``, which must have at most one row per ``on`` key.

    Each keyword maps a target column to an expression over ``updates_df``. Nulls overwrite
    existing values.
    """
    patches_df = updates_df.select(on, struct(*alias_columns(**values)).alias("_patch"))
    patch = col("_patch")
    dtypes = dict(target_df.dtypes)
    merged_columns = {
        column: when(patch.isNotNull(), patch[column].cast(dtypes[column])).otherwise(
            col(column)
        )
        for column in values
    }
    return (
        target_df.join(patches_df, on, "left")
        .withColumns(merged_columns)
        .select(target_df.columns)
    )


def coalesce_defaults(table_name: str, *columns: str) -> dict[str, Column]:
    """Return ``withColumns`` expressions that replace nulls with the table's declared defaults."""
    return {
        column: coalesce(
            column, expr(DEFAULTS[table_name][column]).cast(COLUMNS[table_name][column])
        )
        for column in columns
    }


def build_table_rows(
    table_name: str, rows: DataFrame, *columns: str, **values: ColumnOrName
) -> DataFrame:
    """Conform rows to a table's schema. Omitted columns get their defaults; explicit nulls are preserved."""
    provided_df = rows.select(*columns, *alias_columns(**values))
    defaults = DEFAULTS.get(table_name, {})
    cast_exprs = [
        f"CAST({column if column in provided_df.columns else defaults.get(column, 'NULL')} AS {data_type})"
        f" AS {column}"
        for column, data_type in COLUMNS[table_name].items()
    ]
    return provided_df.selectExpr(*cast_exprs)


def highest_id(df: DataFrame) -> Column:
    """Return the maximum of the first column as a scalar subquery, or 0 if there are no rows."""
    return df.agg(zero_if_null(F.max(df.columns[0]))).scalar()


def assign_sequential_ids(
    rows: DataFrame, order: str, target_df: DataFrame, after: int | None = None
) -> DataFrame:
    """Assign sequential ids in ``order``, continuing from ``after`` or, by default, the target's maximum id.

    The id column is named after the target's key. Jobs pass ``Bank.used_ids`` as ``target_df``,
    which also accounts for deleted rows.
    """
    key = target_df.columns[0]
    numbered_df = OrderedGroups.of(rows, None, order).with_row_number(key).rows
    return numbered_df.withColumn(
        key, col(key) + (highest_id(target_df) if after is None else after)
    )
