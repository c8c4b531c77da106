"""Business rules that apply account and fee changes, cascade them to cards, and write the audit log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from bankspark.functions.columns import alias_columns, status_is
from bankspark.functions.money import coalesce_counts
from bankspark.operators.changes import merge_into
from bankspark.operators.joins import flag_matches
from bankspark.operators.ranking import latest_per_group
from bankspark.plans.rules.changes import get_latest_changes
from bankspark.sources.bank import Bank
from bankspark.sources.run import Run
from bankspark.sources.scratch import materialize

AUDIT_LOG = "audit_log"
REFUSED_CHANGES = "refused_changes"
AUDITED_COLUMNS = (
    "entity",
    "card_id",
    "fee_id",
    "changed_at",
    "old_status",
    "new_status",
)

# Reactivating an account does not reactivate its cards.
CASCADING_STATUSES = ("blocked", "closed", "inactive")


def merge_account_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge unprocessed account changes in ``change_id`` order.

    Changes for unknown accounts, or that would set the balance to null, are logged and skipped.
    Returns all accounts after the merge, each with its cumulative change count.
    """
    run = Run(spark, source, target)
    log_table = "merged_account_changes"
    image_columns = [
        f"{prefix}_{attribute}"
        for attribute in ("status", "amount", "closed_at")
        for prefix in ("old", "new")
    ]
    new_changes = flag_matches(
        run.bank.changes("account", "account_id", *image_columns),
        run.bank.accounts(),
        "known_account",
    )
    new_changes = run.record_new(log_table, new_changes, "change_id")
    run.append(
        "unmatched_account_changes",
        new_changes.filter(~col("known_account")).drop("known_account"),
    )
    run.append(
        REFUSED_CHANGES,
        _refusals(
            new_changes.filter(col("known_account") & _clears_balance()), "null_balance"
        ),
    )
    changes = new_changes.withColumn("is_new", lit(True))
    if log_table in run.bank.table_names:
        changes = changes.unionByName(
            run.bank.table(log_table).withColumn("is_new", lit(False))
        )
    merged = apply_account_changes(run.bank.table("accounts"), changes)
    run.rewrite(
        "accounts",
        affected=lambda accounts: accounts.join(
            new_changes.select("account_id").distinct(), "account_id", "semi"
        ),
        change=lambda accounts: apply_account_changes(accounts, changes).drop(
            "change_count"
        ),
    )
    run.commit()
    return merged.select("account_id", "status", "balance", "closed_at", "change_count")


def _clears_balance() -> Column:
    return isnotnull("old_amount") & isnull("new_amount")


def _refusals(changes: DataFrame, reason: str) -> DataFrame:
    return changes.select("change_id", lit(reason).alias("reason"))


def apply_account_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply deduplicated changes to accounts in ``change_id`` order and add ``change_count``.

    A change updates only the columns whose old and new values differ, and is ignored if it would set
    the balance to null. Populating ``closed_at`` closes the account. The latest change to a column
    is applied only if ``is_new`` is true, so it never reverts later updates by other jobs.
    """

    def latest_value(value: Column, condition: Column) -> Column:
        return max_by(
            struct(value.alias("value"), "is_new"),
            when(condition & ~_clears_balance(), col("change_id")),
        )

    def is_modified(attribute: str) -> Column:
        return ~col(f"old_{attribute}").eqNullSafe(col(f"new_{attribute}"))

    is_closure = isnull("old_closed_at") & isnotnull("new_closed_at")
    latest_values = {
        "status": latest_value(
            when(is_closure, "closed").otherwise(col("new_status")),
            is_closure | is_modified("status"),
        ),
        "balance": latest_value(col("new_amount"), is_modified("amount")),
        "closed_at": latest_value(col("new_closed_at"), is_modified("closed_at")),
    }
    net_changes = changes.groupBy("account_id").agg(
        *alias_columns(
            change_count=count("*"), last=struct(*alias_columns(**latest_values))
        )
    )
    merged_columns = {
        column: when(
            col(f"last.{column}.is_new"), col(f"last.{column}.value")
        ).otherwise(col(column))
        for column in latest_values
    }
    updated_accounts = accounts.join(net_changes, "account_id", "left").withColumns(
        merged_columns
    )
    return updated_accounts.select(*accounts.columns, *coalesce_counts("change_count"))


def cascade_account_status(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cascade a blocked, closed or inactive status from each primary account to its cards.

    Returns the latest cascaded change per card across all runs.
    """
    run = Run(spark, source, target)
    is_cascading = col("new_status").isin(*CASCADING_STATUSES)
    latest_changes = get_latest_changes(
        run.bank, "account", "account_id", "new_status", where=is_cascading
    )
    changes = run.record_new("handled_account_statuses", latest_changes, "change_id")
    cards = run.bank.cards("account_id", col("status").alias("old_status"))
    affected_cards = cards.join(changes, "account_id").select(
        *cards.columns, "new_status", "change_id"
    )
    cascaded = run.record("card_status_cascades", affected_cards)
    run.merge("cards", cascaded, "card_id", status="new_status")
    run.commit()
    return latest_per_group(
        run.bank.table("card_status_cascades"), "card_id", "change_id"
    )


def block_cards_on_fee_change(
    spark: SparkSession, source: str, target: str | None = None, *, max_overdue: int = 5
) -> DataFrame:
    """Apply each fee's latest status update, then block every card with more than ``max_overdue`` overdue fees.

    Updates with a null new status are skipped and logged as refused.
    """
    run = Run(spark, source, target)
    bank = run.bank
    latest_changes = get_latest_changes(
        bank, "fee", "fee_id", "new_status", where=isnotnull("new_status")
    )
    updates = run.record_new("handled_fee_statuses", latest_changes, "change_id")
    refused = _refusals(bank.changes("fee", where=isnull("new_status")), "null_status")
    run.append_new(REFUSED_CHANGES, refused, "change_id")
    fees = bank.fees("card_id", "status", status_is("overdue").alias("was_overdue"))
    delinquent = (
        merge_into(fees, updates, "fee_id", status="new_status")
        .groupBy("card_id")
        .agg(
            *alias_columns(
                overdue_before=count_if("was_overdue"),
                overdue_after=count_if(status_is("overdue")),
            )
        )
        .filter(col("overdue_after") > max_overdue)
    )
    blocked = materialize(
        bank.cards(*alias_columns(old_status="status")).join(delinquent, "card_id")
    )
    run.merge("fees", updates, "fee_id", status="new_status")
    run.merge("cards", blocked, "card_id", status=lit("blocked"))
    run.commit()
    return blocked


def audit_status_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append unlogged card and fee changes to the audit log and return the full log."""
    run = Run(spark, source, target)
    changes = run.bank.rows(
        "row_changes",
        *AUDITED_COLUMNS,
        where=is_audited() & run.backlog("row_changes", AUDIT_LOG),
    )
    run.append_new(AUDIT_LOG, build_audit_rows(run.bank, changes), "change_id")
    run.commit()
    return run.bank.table(AUDIT_LOG)


def is_audited() -> Column:
    """Match all card and fee changes, including those that leave the status unchanged."""
    return col("entity").isin("card", "fee")


def build_audit_rows(bank: Bank, changes: DataFrame) -> DataFrame:
    """Build audit rows for a batch or stream of changes, with old and new status titles as columns and JSON."""
    for prefix in ("old", "new"):
        titles = bank.codes("status", "title").toDF(
            f"{prefix}_status", f"{prefix}_title"
        )
        changes = changes.join(titles, f"{prefix}_status", "left")
    is_card = col("entity") == "card"
    details = struct(*alias_columns(old_status="old_title", new_status="new_title"))
    return changes.select(
        "change_id",
        when(is_card, "cards").otherwise("fees").alias("table_name"),
        when(is_card, col("card_id")).otherwise(col("fee_id")).alias("record_id"),
        "changed_at",
        "old_title",
        "new_title",
        to_json(details, {"ignoreNullFields": "false"}).alias("details"),
    )
