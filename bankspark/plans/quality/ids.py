"""Audit id usage and map retired customer ids to their current ids."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, size, when

from bankspark.functions.columns import first_matching_label, alias_columns
from bankspark.functions.money import zero_if_null
from bankspark.model.constraints import RECORD_TABLES
from bankspark.model.schemas import get_primary_key
from bankspark.operators.joins import flag_matches, union_all
from bankspark.plans.cascades import (
    MERGED_ROWS,
    deleted_rows,
    id_successors,
    unpivot_foreign_keys,
    get_retired_ids,
)
from bankspark.plans.quality.checks import CHILD_TABLES
from bankspark.plans.quality.merges import merge_duplicate_customers
from bankspark.plans.requests import cascade_rekey, delete_customers
from bankspark.session import get_shuffle_partitions
from bankspark.sources.bank import Bank, Source
from bankspark.sources.scratch import (
    materialize,
    new_shared_path,
    short_lived_intermediates,
)

# Approximate maximum number of ids per task, used to choose the audit's partition count.
IDS_PER_TASK = 500_000

_ID_KEYS = ["table_name", "row_id"]


def id_usage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the id high-water mark and integrity metrics for each table with used or referenced ids.

    ``highest_id`` is the highest id ever used, or 0 if there is none; new rows get ids above it.
    ``ids_reused`` counts retired ids that are stored again, which no job allows. ``stale_references``
    point to a retired id and await ``reconcile_late_rows``. ``references_ahead`` point to an id above the
    high-water mark, so they would match a row created later. Duplicate rows count once.
    """
    bank = Bank.open(spark, source)
    stored_ids = union_all(
        _select_row_keys(table, bank.table(table)) for table in RECORD_TABLES
    )
    known_ids = union_all(
        [
            stored_ids.withColumn("stored", lit(True)),
            get_retired_ids(bank).withColumn("retired", lit(True)),
        ]
    )
    id_counts = dict(known_ids.groupBy("table_name").count().collect())
    # An explicit partition count stops AQE from coalescing partitions by size, which is small until the ids are hashed.
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(sum(id_counts.values()) / IDS_PER_TASK)
    )
    used_ids = union_all(
        _select_row_keys(table, bank.used_ids(table)) for table in RECORD_TABLES
    )
    highest_ids = materialize(
        used_ids.groupBy("table_name").agg(F.max("row_id").alias("highest_id"))
    )

    def with_highest_id(df: DataFrame) -> DataFrame:
        # Safe to broadcast: at most one row per declared table.
        return df.join(broadcast(highest_ids), "table_name", "left").fillna(
            {"highest_id": 0}
        )

    is_stored = col("stored") > 0
    is_retired = col("retired") > 0
    is_above_highest_id = col("row_id") > col("highest_id")
    references = union_all(
        unpivot_foreign_keys(table, bank.table(table))
        for table in (*CHILD_TABLES, "row_changes")
    )
    references = references.toDF("child", "child_id", "column_name", *_ID_KEYS)
    # Only forward and stale references affect the counts. Keep references to tables with no ids so those tables are listed.
    forward_references = (
        with_highest_id(references)
        .filter(is_above_highest_id | ~col("table_name").isin(list(id_counts)))
        .drop("highest_id")
    )
    stale_references = references.join(get_retired_ids(bank), _ID_KEYS, "semi")
    flagged_references = (
        union_all([forward_references, stale_references])
        .repartition(num_partitions, *references.columns)
        .distinct()
    )
    usage_by_id = (
        union_all([known_ids, flagged_references.groupBy(_ID_KEYS).count()])
        .repartition(num_partitions, *_ID_KEYS)
        .groupBy(_ID_KEYS)
        .agg(
            *alias_columns(
                stored=count("stored"),
                retired=count("retired"),
                referred=F.sum("count"),
            )
        )
    )
    audit_aggs = alias_columns(
        ids_stored=count_if(is_stored),
        ids_retired=count_if(is_retired),
        ids_reused=count_if(is_stored & is_retired),
        stale_references=zero_if_null(F.sum(when(is_retired, col("referred")))),
        references_ahead=zero_if_null(
            F.sum(when(is_above_highest_id, col("referred")))
        ),
    )
    return (
        with_highest_id(usage_by_id)
        .groupBy("table_name", "highest_id")
        .agg(*audit_aggs)
    )


def consolidate_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge duplicate customers, apply delete and rekey requests, and return all customer ids retired so far.

    Downstream systems use this mapping to sync their ids. ``fate`` is the retirement reason: merged, deleted
    or rekeyed. ``current_id`` is the final id after all ``changes``, or null if that customer was deleted.
    The three jobs commit independently, so an interrupted run resumes where it stopped.
    """
    target = target or new_shared_path(spark, "trial")
    for job in (merge_duplicate_customers, delete_customers, cascade_rekey):
        with short_lived_intermediates():
            job(spark, source, target)
    return resolve_retired_ids(Bank.open(spark, target), "customers")


def resolve_retired_ids(bank: Bank, table: str) -> DataFrame:
    """Return a table's retired ids with their retirement reason (``fate``), ``current_id`` and number of ``changes``."""
    matches_table = col("table_name") == table
    deleted_ids = (
        deleted_rows(bank).filter(matches_table).select(col("row_id").alias("new_id"))
    )
    retirement_reason = first_matching_label(
        merged=col("steps")[0]["log"] == MERGED_ROWS, otherwise="rekeyed"
    )
    remapped_ids = flag_matches(
        id_successors(bank).filter(matches_table), deleted_ids, "is_dead"
    ).select(
        col("old_id").alias(get_primary_key(table)),
        *alias_columns(
            fate=retirement_reason,
            current_id=when(~col("is_dead"), col("new_id")),
            changes=size("steps"),
        ),
    )
    return remapped_ids.union(
        deleted_ids.select("new_id", lit("deleted"), lit(None), lit(0))
    )


def _select_row_keys(table: str, rows: DataFrame) -> DataFrame:
    return rows.select(
        *alias_columns(table_name=lit(table), row_id=get_primary_key(table))
    )
