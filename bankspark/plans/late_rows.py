"""Reconciling late-arriving rows with earlier merges, deletes and rekeys.

Deliveries are stored unchanged, so a late row can reference a retired id. Only rows ingested since the
last reconciliation are looked up in the logs. Feed scans are pruned to the id ranges of stale rows, and
only the affected partitions are rewritten, so the cost scales with the new data rather than the full
history. Chains of id changes need no traversal: ``ID_SUCCESSORS`` always holds the current id.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    isnotnull,
    lit,
    sort_array,
    when,
)

from bankspark.functions.columns import alias_columns
from bankspark.model.constraints import REFERENCING_FEEDS
from bankspark.model.schemas import get_primary_key
from bankspark.operators.changes import merge_into
from bankspark.operators.joins import flag_matches, union_all
from bankspark.plans.cascades import (
    MERGED_ROWS,
    REKEYED_ROWS,
    deleted_rows,
    id_successors,
    unpivot_foreign_keys,
)
from bankspark.sources.bank import Bank
from bankspark.sources.pruning import build_id_range_filter
from bankspark.sources.run import (
    DELETED_ROWS,
    RECENT_RANGES,
    Run,
    Transform,
    unreconciled,
)
from bankspark.sources.scratch import materialize

RECONCILED_ROWS = "reconciled_rows"
RECONCILED_SCHEMA = "table_name string, row_id bigint, action string, old_customer_id bigint, new_customer_id bigint"

_ROW_KEYS = ["table_name", "row_id"]
_REFERENCE_KEYS = ["parent", "old_id"]


def quarantine_table_name(feed: str) -> str:
    """Return the name of the table that stores a feed's removed rows and their ``reasons``."""
    return f"removed_{feed}"


def catch_up(run: Run) -> None:
    """Apply earlier cascades to the late-arriving rows and commit.

    A row that references a merged or rekeyed id is remapped to the final successor and recorded in the log
    of each step in the chain. A row that references a deleted id, directly or through a successor, is
    quarantined and logged as deleted. Removing a payment removes all its history, regardless of arrival time.
    """
    feeds = [
        feed for feed in REFERENCING_FEEDS if unreconciled(feed) in run.bank.table_names
    ]
    if not feeds:
        return
    stale_refs = materialize(_stale_references(run.bank, feeds))
    if not stale_refs.isEmpty():
        removed = materialize(_find_rows_to_remove(run.bank, stale_refs))
        _apply_corrections(
            run, removed, materialize(stale_refs.join(removed, _ROW_KEYS, "anti"))
        )
    run.drop(*map(unreconciled, feeds))
    run.commit()


def _stale_references(bank: Bank, feeds: list[str]) -> DataFrame:
    """Return each late reference to a retired ``old_id``, with any ``new_id`` and ``steps`` and an ``is_dead`` flag.

    Ids are deduplicated before the lookup, and only the retired ones are joined back to the referencing rows.
    """
    references = union_all(
        unpivot_foreign_keys(feed, bank.table(unreconciled(feed))) for feed in feeds
    )
    successors = id_successors(bank).withColumnRenamed("table_name", "parent")
    resolved_ids = (
        references.select(_REFERENCE_KEYS)
        .distinct()
        .join(successors, _REFERENCE_KEYS, "left")
    )
    resolved_ids = resolved_ids.withColumn("last_id", coalesce("new_id", "old_id"))
    flagged_ids = flag_matches(
        resolved_ids, deleted_rows(bank).toDF("parent", "last_id"), "is_dead"
    )
    return references.join(
        materialize(flagged_ids.filter(col("is_dead") | isnotnull("new_id"))),
        _REFERENCE_KEYS,
    )


def _find_rows_to_remove(bank: Bank, stale_refs: DataFrame) -> DataFrame:
    """Return the distinct keys of the rows to remove, with their ``reasons``."""
    orphans = stale_refs.filter("is_dead")
    orphan_payment_filter = _make_id_filter(
        _filter_by_feed("payments", orphans).select("payment_id")
    )
    history = unpivot_foreign_keys(
        "row_changes", orphan_payment_filter(bank.table("row_changes"))
    )
    reasons = sort_array(collect_set(concat(lit("deleted_"), "column_name")))
    return (
        union_all([orphans, history]).groupBy(_ROW_KEYS).agg(reasons.alias("reasons"))
    )


def _apply_corrections(run: Run, removed: DataFrame, remapped: DataFrame) -> None:
    """Rewrite the feeds that have removed or remapped rows, and append to the logs."""
    affected = union_all(
        [removed.select("table_name"), remapped.select("table_name", "column_name")]
    )
    for feed, columns in (
        affected.groupBy("table_name").agg(collect_set("column_name")).collect()
    ):
        deletes, updates = (_filter_by_feed(feed, rows) for rows in (removed, remapped))
        key = get_primary_key(feed)
        filter_affected = _make_id_filter(
            deletes.select(key).union(updates.select(key))
        )
        run.rewrite(
            feed,
            filter_affected,
            partial(_remove_and_remap_rows, deletes.select(key), updates, columns),
        )
        run.append(
            quarantine_table_name(feed),
            filter_affected(run.bank.table(feed))
            .join(deletes, key)
            .dropDuplicates([key]),
        )
        run.retire(feed, deletes.select(key))

    run.append(DELETED_ROWS, removed.select(_ROW_KEYS))
    steps = remapped.select(*_ROW_KEYS, inline("steps"))
    for log_table in {MERGED_ROWS, REKEYED_ROWS}.intersection(run.bank.table_names):
        run.append(
            log_table,
            steps.filter(col("log") == log_table)
            .drop("log")
            .dropDuplicates([*_ROW_KEYS, "new_id"]),
        )
    run.append(RECONCILED_ROWS, _build_reconciliation_report(removed, remapped))


def _filter_by_feed(feed: str, rows: DataFrame) -> DataFrame:
    return (
        rows.filter(col("table_name") == feed)
        .drop("table_name")
        .withColumnRenamed("row_id", get_primary_key(feed))
    )


def _make_id_filter(ids: DataFrame) -> Transform:
    """Return a transform that semi-joins on the single column of ``ids``, with a range filter for data skipping."""
    (column,) = ids.columns
    range_filter = build_id_range_filter(column, ids, RECENT_RANGES)
    return lambda rows: rows.filter(range_filter).join(ids, column, "semi")


def _remove_and_remap_rows(
    gone: DataFrame, moves: DataFrame, columns: list[str], rows: DataFrame
) -> DataFrame:
    (key,) = gone.columns
    rows = rows.join(gone, key, "anti")
    for column in columns:
        rows = merge_into(
            rows, moves.filter(col("column_name") == column), key, **{column: "new_id"}
        )
    return rows


def _build_reconciliation_report(removed: DataFrame, remapped: DataFrame) -> DataFrame:
    is_customer = col("column_name") == "customer_id"
    customer_ids = {
        f"{prefix}_customer_id": F.max(when(is_customer, col(f"{prefix}_id")))
        for prefix in ("old", "new")
    }
    remapped = remapped.groupBy(_ROW_KEYS).agg(
        *alias_columns(action=lit("moved"), **customer_ids)
    )
    return union_all(
        [remapped, removed.select(*_ROW_KEYS, lit("removed").alias("action"))]
    )
