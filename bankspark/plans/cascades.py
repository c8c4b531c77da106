"""Cascading deletes and key updates along the declared foreign keys.

An id removed from its table is permanently retired. The logs maintained here prevent its reuse
and let ``late_rows`` reconcile late-arriving rows that still reference it.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    lit,
    struct,
)

from bankspark.functions.columns import alias_columns
from bankspark.model.constraints import (
    SET_NULL_ON_DELETE,
    DEPENDENCY_LEVELS,
    RECORD_TABLES,
    get_foreign_keys,
)
from bankspark.model.schemas import get_primary_key
from bankspark.operators.changes import merge_into
from bankspark.operators.joins import union_all
from bankspark.sources.bank import Bank
from bankspark.sources.run import DELETED_ROWS, ID_SUCCESSORS, Run
from bankspark.sources.scratch import materialize

REKEYED_ROWS = "rekeyed_rows"
MERGED_ROWS = "merged_rows"


def deleted_rows(bank: Bank) -> DataFrame:
    """Return ``table_name, row_id`` for every row deleted so far."""
    return bank.log(DELETED_ROWS, "table_name string, row_id bigint")


def id_successors(bank: Bank) -> DataFrame:
    """Return every merged or rekeyed ``old_id`` with its final ``new_id`` and the chain of ``steps`` between them."""
    id_fields = "old_id bigint, new_id bigint"
    return bank.log(
        ID_SUCCESSORS,
        f"table_name string, {id_fields}, steps array<struct<log string, {id_fields}>>",
    )


def get_retired_ids(bank: Bank) -> DataFrame:
    """Return one ``table_name, row_id`` row for each deleted, merged or rekeyed id."""
    return deleted_rows(bank).union(id_successors(bank).select("table_name", "old_id"))


def unpivot_foreign_keys(table: str, rows: DataFrame) -> DataFrame:
    """Return ``table_name, row_id, column_name, parent, old_id`` for each non-null foreign key in ``rows``."""
    rows, foreign_keys = _get_foreign_keys(table, rows)
    entries = [
        struct(
            *alias_columns(column_name=lit(column), parent=lit(parent), old_id=column)
        )
        for column, parent in foreign_keys.items()
    ]
    id_columns = alias_columns(table_name=lit(table), row_id=get_primary_key(table))
    return rows.select(*id_columns, inline(array(*entries))).filter(isnotnull("old_id"))


def _get_foreign_keys(table: str, rows: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return the rows subject to foreign keys, and a mapping of foreign key column to parent table.

    In ``row_changes``, only payment history rows have a parent.
    """
    if table == "row_changes":
        return rows.filter(col("entity") == "payment"), {"payment_id": "payments"}
    return rows, get_foreign_keys(table)


def cascade_delete(run: Run, table: str, keys: DataFrame) -> None:
    """Delete rows from a record table and cascade to their dependents, one dependency level at a time.

    Each level's keys are logged in ``DELETED_ROWS`` before the next level is scanned, and each
    table is rewritten once at the end. Deleting a payment also deletes its history.
    """
    deleted_keys: dict[str, DataFrame] = {}
    level_logs: list[DataFrame] = []

    def log_level_deletes(keys_by_table: dict[str, DataFrame]) -> None:
        entries = [
            ids.toDF("row_id").select(lit(name).alias("table_name"), "row_id")
            for name, ids in keys_by_table.items()
        ]
        logged = run.record(DELETED_ROWS, union_all(entries).distinct())
        level_logs.append(logged)
        deleted_keys.update(
            {
                name: logged.filter(col("table_name") == name).select("row_id")
                for name in keys_by_table
            }
        )

    log_level_deletes({table: keys})
    for level in (*DEPENDENCY_LEVELS, ("row_changes",)):
        dependent_keys = {
            name: ids
            for name in level
            if (ids := _find_dependent_keys(run, name, deleted_keys)) is not None
        }
        if dependent_keys:
            log_level_deletes(dependent_keys)

    max_ids = materialize(
        union_all(level_logs).groupBy("table_name").agg(F.max("row_id").alias("row_id"))
    )
    for name in deleted_keys:
        max_deleted_id = max_ids.filter(col("table_name") == name).select("row_id")
        _apply_deletes(run, name, deleted_keys, max_deleted_id)
        run.retire(name, max_deleted_id)


def _apply_deletes(
    run: Run, table: str, deleted_keys: dict[str, DataFrame], max_deleted_id: DataFrame
) -> None:
    """Rewrite a table without its deleted rows, nulling optional foreign keys that reference deleted parents."""
    key = get_primary_key(table)
    ids_by_column = {key: deleted_keys[table].toDF(key)}
    for column, parent in get_foreign_keys(table).items():
        if column in SET_NULL_ON_DELETE and parent in deleted_keys:
            ids_by_column[column] = deleted_keys[parent].toDF(column)

    def delete_and_set_null(rows: DataFrame) -> DataFrame:
        rows = rows.join(ids_by_column[key], key, "anti")
        for column in ids_by_column.keys() - {key}:
            rows = merge_into(
                rows, ids_by_column[column], column, **{column: lit(None)}
            )
        return rows

    if len(ids_by_column) > 1:
        # The optional foreign keys have not been scanned for matches yet.
        run.rewrite(
            table, partial(_filter_referencing_rows, ids_by_column), delete_and_set_null
        )
    else:
        run.rewrite_found(
            table,
            max_deleted_id,
            partial(_filter_referencing_rows, ids_by_column),
            delete_and_set_null,
        )


def _filter_referencing_rows(ids: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Return the rows that match the given ids on any column, once per matching column."""
    return union_all(
        rows.join(values, column, "semi") for column, values in ids.items()
    )


def _find_dependent_keys(
    run: Run, table: str, deleted_keys: dict[str, DataFrame]
) -> DataFrame | None:
    """Return the primary keys of rows that reference a deleted row, or None if no cascading foreign key applies."""
    rows, foreign_keys = _get_foreign_keys(table, run.bank.table(table))
    ids_by_column = {
        column: deleted_keys[parent].toDF(column)
        for column, parent in foreign_keys.items()
        if parent in deleted_keys and column not in SET_NULL_ON_DELETE
    }
    return (
        _filter_referencing_rows(ids_by_column, rows).select(get_primary_key(table))
        if ids_by_column
        else None
    )


def rekey_with_dependents(run: Run, table: str, mapping: DataFrame) -> None:
    """Update a table's primary keys, and all foreign keys that reference them, from ``old_id`` to ``new_id``.

    New ids must not be in use or retired. Every change is logged in ``REKEYED_ROWS`` under the row's original key.
    """
    _apply_id_mapping(
        run,
        {table: [get_primary_key(table)], **_get_referencing_columns(table)},
        mapping,
        REKEYED_ROWS,
    )
    _record_successors(run, table, mapping, REKEYED_ROWS)


def cascade_merge(run: Run, table: str, mapping: DataFrame) -> None:
    """Delete the rows keyed by ``old_id`` and remap all references to them to ``new_id``.

    Every deleted or remapped row is logged in ``MERGED_ROWS``.
    """
    _apply_id_mapping(run, _get_referencing_columns(table), mapping, MERGED_ROWS)
    run.append(
        MERGED_ROWS,
        mapping.select(
            *alias_columns(table_name=lit(table), row_id="old_id"), "old_id", "new_id"
        ),
    )
    run.withdraw(table, mapping.select(col("old_id").alias(get_primary_key(table))))
    _record_successors(run, table, mapping, MERGED_ROWS)


def _record_successors(
    run: Run, table: str, mapping: DataFrame, log_table: str
) -> None:
    """Record the new id mappings and extend every successor chain that ended at one of their old ids."""
    step = array(struct(lit(log_table).alias("log"), "old_id", "new_id"))
    new_chains = mapping.select(
        lit(table).alias("table_name"), "old_id", "new_id", step.alias("steps")
    )
    next_steps = new_chains.toDF("table_name", "new_id", "next_id", "next_step")
    steps = concat("steps", coalesce("next_step", array()))
    chains = id_successors(run.bank).join(next_steps, ["table_name", "new_id"], "left")
    chains = chains.select(
        "table_name",
        "old_id",
        *alias_columns(new_id=coalesce("next_id", "new_id"), steps=steps),
    )
    run.replace(ID_SUCCESSORS, new_chains.unionByName(chains))
    run.retire(table, mapping.select("old_id"))


def _get_referencing_columns(table: str) -> dict[str, list[str]]:
    columns_by_table = {
        name: [key for key, parent in get_foreign_keys(name).items() if parent == table]
        for name in RECORD_TABLES
    }
    return {name: keys for name, keys in columns_by_table.items() if keys}


def _apply_id_mapping(
    run: Run, columns_by_table: dict[str, list[str]], mapping: DataFrame, log_table: str
) -> None:
    """Remap ids in the given columns. The log is written first because it also determines which tables to rewrite."""
    references = [
        run.bank.table(name).select(
            alias_columns(
                table_name=lit(name), row_id=get_primary_key(name), old_id=column
            )
        )
        for name in columns_by_table
        for column in columns_by_table[name]
    ]
    changes = (
        union_all(references)
        .join(mapping, "old_id")
        .select("table_name", "row_id", "old_id", "new_id")
    )
    logged = run.record(
        log_table, changes.dropDuplicates(["table_name", "row_id", "new_id"])
    )
    for name in columns_by_table:
        new_ids = {
            column: mapping.withColumnRenamed("old_id", column)
            for column in columns_by_table[name]
        }
        table_changes = logged.filter(col("table_name") == name)
        run.rewrite_found(
            name,
            table_changes,
            partial(_filter_referencing_rows, new_ids),
            partial(_remap_id_columns, new_ids),
        )


def _remap_id_columns(new_ids: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    for column, mapping in new_ids.items():
        rows = merge_into(rows, mapping, column, **{column: "new_id"})
    return rows
