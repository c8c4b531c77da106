"""Data quality checks for the declared constraints. Each reports violations by table, column and row."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    struct,
)

from bankspark.functions.columns import (
    ColumnOrName,
    matching_labels,
    map_lookup,
    alias_columns,
)
from bankspark.functions.text import collation_key
from bankspark.model import constraints
from bankspark.model.schemas import get_primary_key
from bankspark.operators.joins import join_aggregate, union_all
from bankspark.sources.bank import Bank, Source
from bankspark.sources.scratch import materialize

FINDING_COLUMNS = ["table_name", "column_name", "row_id"]
CHILD_TABLES = [
    table for table in constraints.RECORD_TABLES if constraints.get_foreign_keys(table)
]


def null_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in required columns. Empty strings do not count as null."""
    rules = {
        table: {name: isnotnull(name) for name in columns}
        for table, columns in constraints.REQUIRED_COLUMNS.items()
    }
    return find_violations(Bank.open(spark, source), rules).distinct()


def check_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find amounts and terms that violate check constraints. An array is reported once even if several elements fail."""
    return find_violations(
        Bank.open(spark, source), _parse_rules(constraints.CHECK_CONSTRAINTS)
    ).distinct()


def domain_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find values outside their column's domain, labeled ``not_listed``, ``too_long`` or ``out_of_range``."""
    rules: dict[str, dict[str, Column]] = {}
    violation_types: dict[str, str] = {}

    def add_rule(
        table: str, column: str, violation_type: str, condition: Column
    ) -> None:
        rules.setdefault(table, {})[column] = condition
        violation_types[f"{table}.{column}"] = violation_type

    for table, allowed_values in constraints.ALLOWED_VALUES.items():
        for column, values in allowed_values.items():
            add_rule(table, column, "not_listed", col(column).isin(*values))
    for table, max_lengths in constraints.MAX_LENGTHS.items():
        for column, max_length in max_lengths.items():
            add_rule(table, column, "too_long", length(column) <= max_length)
    for table, columns in constraints.LIMITED_AMOUNT_COLUMNS.items():
        for column in columns:
            add_rule(
                table, column, "out_of_range", F.abs(column) < constraints.AMOUNT_LIMIT
            )

    violation_type = map_lookup(
        violation_types, concat_ws(".", "table_name", "column_name")
    )
    return (
        find_violations(Bank.open(spark, source), rules)
        .distinct()
        .withColumn("problem", violation_type)
    )


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find all rows with a duplicate business key, along with the lowest id in each duplicate group.

    String comparison ignores case, accents and trailing spaces. Nulls never count as duplicates.
    """
    bank = Bank.open(spark, source)
    keys_df = union_all(
        _unpivot_values(
            bank, table, {column: collation_key(column) for column in columns}
        )
        for table, columns in constraints.UNIQUE_COLUMNS.items()
    )
    group_keys = ["table_name", "column_name", "value"]
    duplicate_groups = (
        keys_df.groupBy(group_keys)
        .agg(F.min("row_id").alias("first_id"), F.max("row_id").alias("last_id"))
        .filter(col("first_id") != col("last_id"))
    )
    cross_row_duplicates = join_aggregate(
        keys_df, duplicate_groups, group_keys, "inner"
    ).select(*FINDING_COLUMNS, "first_id")
    within_row_duplicates = find_violations(
        bank, _parse_rules(constraints.UNIQUE_WITHIN_ROW)
    ).withColumn("first_id", col("row_id"))
    return union_all([cross_row_duplicates, within_row_duplicates]).distinct()


def orphan_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign keys and lookup codes with no matching parent row, reporting the missing value as a string."""
    bank = Bank.open(spark, source)
    missing_value = col("value").cast("string").alias("missing_value")
    orphan_dfs = (
        df.select(*FINDING_COLUMNS, missing_value)
        for df in (_find_orphaned_references(bank), _find_unknown_codes(bank))
    )
    return union_all(orphan_dfs).dropDuplicates(FINDING_COLUMNS)


def _find_orphaned_references(bank: Bank) -> DataFrame:
    """Find orphaned foreign keys. Only distinct keys are shuffled; the few missing ones are joined back to their rows."""
    parent_indexes = {
        table: index
        for index, table in enumerate(dict.fromkeys(constraints.PARENT_TABLES.values()))
    }

    def get_references(table: str) -> DataFrame:
        foreign_key_structs = [
            struct(
                *alias_columns(
                    column_name=lit(column),
                    parent=lit(parent_indexes[parent]),
                    value=column,
                )
            )
            for column, parent in constraints.get_foreign_keys(table).items()
        ]
        id_columns = alias_columns(table_name=lit(table), row_id=get_primary_key(table))
        return (
            bank.table(table)
            .select(*id_columns, inline(array(*foreign_key_structs)))
            .filter(isnotnull("value"))
        )

    join_keys = ["parent", "value"]
    references = union_all(map(get_references, CHILD_TABLES))
    parent_keys_df = union_all(
        bank.rows(table, lit(index)).toDF("value", "parent")
        for table, index in parent_indexes.items()
    )
    all_keys_df = union_all(
        [references.select(join_keys), parent_keys_df.withColumn("present", lit(True))]
    )
    missing_keys_df = (
        all_keys_df.groupBy(join_keys)
        .agg(count("present").alias("parents"))
        .filter("parents = 0")
    )
    return references.join(materialize(missing_keys_df), join_keys)


def _find_unknown_codes(bank: Bank) -> DataFrame:
    """Find codes with no lookup entry of the ``kind`` their column requires."""
    code_columns = {
        table: {column: column for column in constraints.get_code_columns(table)}
        for table in CHILD_TABLES
    }
    codes = union_all(
        _unpivot_values(bank, table, columns)
        for table, columns in code_columns.items()
        if columns
    )
    valid_codes = bank.table("lookups").select(
        *alias_columns(
            column_name=map_lookup(constraints.CODE_COLUMNS, "kind"), value="code"
        )
    )
    return codes.join(
        bank.broadcast_if_small(valid_codes), ["column_name", "value"], "anti"
    )


def find_violations(bank: Bank, rules: Mapping[str, Mapping[str, Column]]) -> DataFrame:
    """Find violations of ``rules``, keyed by table and column, in one scan per table. A null result passes.

    Results are not deduplicated, so duplicate feed rows are reported once per occurrence.
    """
    violation_dfs = []
    for table, conditions in rules.items():
        failure_conditions = {
            column: ~condition for column, condition in conditions.items()
        }
        invalid_df = bank.table(table).filter(reduce(or_, failure_conditions.values()))
        column_name = explode(matching_labels(**failure_conditions))
        violation_dfs.append(
            invalid_df.select(
                *alias_columns(
                    table_name=lit(table),
                    column_name=column_name,
                    row_id=get_primary_key(table),
                )
            )
        )
    return union_all(violation_dfs)


def _parse_rules(
    rules: Mapping[str, Mapping[str, str]],
) -> dict[str, dict[str, Column]]:
    return {
        table: {column: expr(sql_expr) for column, sql_expr in checks.items()}
        for table, checks in rules.items()
    }


def _unpivot_values(
    bank: Bank, table: str, columns: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Unpivot columns of the same type into one row per non-null value, in a single scan."""
    df = bank.table(table).select(
        *alias_columns(table_name=lit(table), row_id=get_primary_key(table), **columns)
    )
    return df.unpivot(
        ["table_name", "row_id"], list(columns), "column_name", "value"
    ).filter(isnotnull("value"))
