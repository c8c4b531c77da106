"""Reports on current statuses and the change history of payments and cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    quarter,
    when,
    year,
)

from bankspark.functions.columns import matching_labels, alias_columns
from bankspark.functions.dates import truncate_to_day
from bankspark.functions.money import coalesce_counts
from bankspark.operators.joins import union_all
from bankspark.operators.ordered import OrderedGroups
from bankspark.plans.relations import sums
from bankspark.sources.bank import Bank, Source


def current_status_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored status of each fee and card with its display name, or null if it has none."""
    bank = Bank.open(spark, source)
    records = union_all(
        bank.rows(name, "status", lit(name)).toDF("record_id", "status", "table_name")
        for name in ("fees", "cards")
    )
    with_titles = records.join(
        bank.codes("status", status_title="title"), "status", "left"
    )
    return with_titles.select("table_name", "record_id", "status", "status_title")


def payment_status_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Return the status changes of each existing payment, numbered chronologically."""
    bank = Bank.open(spark, source)
    change_columns = ["changed_at", "old_status", "new_status"]
    payment_columns = ["customer_id", "account_id", "amount", "paid_at", "pay_method"]
    history = bank.changes(
        "payment", "payment_id", *change_columns, where=isnotnull("payment_id")
    )
    return (
        OrderedGroups.of(history, "payment_id", "changed_at", "change_id")
        .with_row_number("step_no")
        .rows.join(bank.rows_by_key("payments", *payment_columns), "payment_id")
        .select(
            "change_id",
            "payment_id",
            col("step_no").cast("int"),
            *change_columns,
            *payment_columns
        )
    )


def payment_history_by_quarter(spark: SparkSession, source: Source) -> DataFrame:
    """Count history records and the distinct payments they cover, by quarter of the payment date."""
    bank = Bank.open(spark, source)
    paid_on = truncate_to_day("paid_at")
    return (
        bank.changes("payment", "payment_id")
        .groupBy("payment_id")
        .agg(count("*").alias("history_count"))
        .join(
            bank.rows_by_key("payments", "paid_at", where=isnotnull("paid_at")),
            "payment_id",
        )
        .groupBy(*alias_columns(paid_year=year(paid_on), paid_quarter=quarter(paid_on)))
        .agg(*sums("history_count"), count("*").alias("payment_count"))
    )


def reconcile_payment_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return payments with missing or inconsistent history, one row per failed check.

    ``no_history``: the payment has no history records.
    ``broken_chain``: the history doesn't start from ``initial``, or an ``old_status`` differs from
    the previous ``new_status``.
    ``status_mismatch``: the latest status in the history differs from the stored status.
    """
    bank = Bank.open(spark, source)
    history = bank.changes(
        "payment",
        "payment_id",
        "old_status",
        "new_status",
        where=isnotnull("payment_id"),
    )
    expected_old_status = when(isnull("previous"), "initial").otherwise(
        col("previous.new_status")
    )
    history_summary = (
        OrderedGroups.of(history, "payment_id", "change_id")
        .with_previous("previous", "new_status")
        .rows.groupBy("payment_id")
        .agg(
            count("*").alias("history_count"),
            bool_or(~col("old_status").eqNullSafe(expected_old_status)).alias("broken"),
            max_by("new_status", "change_id").alias("last_status"),
        )
    )
    failed_checks = matching_labels(
        no_history=isnull("history_count"),
        broken_chain=col("broken"),
        status_mismatch=isnotnull("history_count")
        & ~col("last_status").eqNullSafe(col("status")),
    )
    return (
        bank.rows_by_key("payments", "status")
        .join(history_summary, "payment_id", "left")
        .select(
            "payment_id",
            explode(failed_checks).alias("problem"),
            *coalesce_counts("history_count")
        )
    )


def card_status_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Build status validity periods per card (SCD Type 2), merging consecutive updates with the same status."""
    changes = Bank.open(spark, source).changes(
        "card",
        "card_id",
        "changed_at",
        col("new_status").alias("status"),
        where=isnotnull("card_id"),
    )
    is_period_start = isnull("previous") | ~col("previous.status").eqNullSafe(
        col("status")
    )
    with_period_no = (
        OrderedGroups.of(changes, "card_id", "change_id")
        .with_previous("previous", "status")
        .with_running_total("period_no", is_period_start.cast("int"))
        .rows
    )
    # Duplicate each period's first change into the previous period to supply that period's valid_to.
    period_offsets = when(
        is_period_start & (col("period_no") > 1), lit([0, 1])
    ).otherwise(lit([0]))
    exploded = with_period_no.withColumn("back", explode(period_offsets))
    is_same_period = col("back") == 0
    return exploded.groupBy(
        "card_id",
        (col("period_no") - col("back")).cast("int").alias("period_no"),
        when(is_same_period, col("status"))
        .otherwise(col("previous.status"))
        .alias("status"),
    ).agg(
        F.max(when(is_same_period & is_period_start, col("changed_at"))).alias(
            "valid_from"
        ),
        F.max(when(~is_same_period, col("changed_at"))).alias("valid_to"),
        count_if(is_same_period).alias("change_count"),
    )
