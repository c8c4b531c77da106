"""Business rules triggered by payments: settling fees, crediting bills and logging settlements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, isnotnull, isnull, lit, when

from bankspark.functions.columns import (
    first_matching_label,
    alias_columns,
    nullify_unless,
    status_is,
)
from bankspark.functions.money import total, sum_or_zero
from bankspark.model.schemas import TOTAL
from bankspark.operators.joins import join_aggregate
from bankspark.operators.ordered import OrderedGroups
from bankspark.operators.ranking import top_k_per_group
from bankspark.plans.requests.intake import REFUSED_REQUESTS
from bankspark.sources.bank import Bank
from bankspark.sources.run import Run
from bankspark.sources.scratch import materialize


def settle_covered_fees(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    completed_only: bool = False
) -> DataFrame:
    """Mark fees as paid once their payments cover the total, and return each with its settling payment.

    Positive payments count regardless of status, even rejected ones, unless ``completed_only`` is set.
    ``completed_total`` is the amount covered by completed payments.
    """
    run = Run(spark, source, target)
    settled = run.record("fee_settlements", find_covered_fees(run.bank, completed_only))
    run.merge("fees", settled, "fee_id", status=lit("paid"))
    run.commit()
    return settled


def find_covered_fees(bank: Bank, completed_only: bool) -> DataFrame:
    """Return unpaid fees covered by the running total of their payments, accumulated in ID order."""
    is_eligible = col("amount") > 0
    if completed_only:
        is_eligible &= status_is("completed")
    payments = bank.payments(
        "fee_id", "amount", status_is("completed").alias("completed"), where=is_eligible
    )
    unpaid_fees = bank.fees(
        "total_amount", *alias_columns(old_status="status"), where=~status_is("paid")
    )
    is_covered = col("paid_so_far") >= col("total_amount")
    return (
        OrderedGroups.of(payments.join(unpaid_fees, "fee_id"), "fee_id", "payment_id")
        .with_running_total("paid_so_far", "amount")
        .rows.groupBy("fee_id", "old_status")
        .agg(
            F.min(when(is_covered, col("payment_id"))).alias("settling_payment_id"),
            total("amount").alias("paid_total"),
            sum_or_zero("amount", col("completed")).alias("completed_total"),
        )
        .filter(isnotnull("settling_payment_id"))
    )


def credit_fee_bills(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    require_full: bool = False
) -> DataFrame:
    """Credit unprocessed fee payment requests to the matching bills and return those bills.

    Every bill for a fee is credited the full sum and marked as paid. With ``require_full``, a bill
    is marked as paid only if its amount due is covered. Refused requests are skipped.
    """
    run = Run(spark, source, target)
    requests = run.bank.requests("fee_payment", "fee_id", "amount").filter(
        "fee_id IS NOT NULL AND amount > 0"
    )
    requests = run.not_yet_in(REFUSED_REQUESTS, requests, "request_id")
    payments = run.record_new("credited_payments", requests, "request_id")
    credits_by_fee = payments.groupBy("fee_id").agg(total("amount").alias("credited"))

    new_amount_paid = col("amount_paid") + col("credited")
    is_settled = new_amount_paid >= col("amount_due") if require_full else lit(True)
    bills = join_aggregate(
        run.bank.table("fee_bills"), credits_by_fee, "fee_id", "inner"
    ).select(
        "bill_id",
        "fee_id",
        "credited",
        new_amount_paid.cast(TOTAL).alias("amount_paid"),
        col("status").alias("old_status"),
        when(is_settled, "paid").otherwise(col("status")).alias("new_status"),
    )
    credited = run.record("bill_credits", bills)
    run.merge(
        "fee_bills", credited, "bill_id", amount_paid="amount_paid", status="new_status"
    )
    run.commit()
    return credited


def log_settled_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Log newly completed payments, routing those that cannot be logged to ``unlogged_settlements``."""
    run = Run(spark, source, target)
    is_completion = (col("new_status") == "completed") & (
        col("old_status") != "completed"
    )
    changes = run.bank.changes(
        "payment",
        "payment_id",
        where=is_completion & run.backlog("row_changes", "settlement_log"),
    )
    for table in ("settlement_log", "unlogged_settlements"):
        changes = run.not_yet_in(table, changes, "change_id")
    settlements = materialize(build_settlement_rows(run.bank, changes))
    is_logged = col("outcome") == "logged"
    run.append("settlement_log", settlements.filter(is_logged).drop("outcome"))
    run.append(
        "unlogged_settlements",
        settlements.filter(~is_logged).select(
            *changes.columns, *alias_columns(reason="outcome")
        ),
    )
    run.commit()
    return settlements


def build_settlement_rows(bank: Bank, changes: DataFrame) -> DataFrame:
    """Multiply each payment by the installment count of its customer's latest fee, whichever fee it paid."""
    fees = bank.fees("customer_id", "installment_count", "created_at")
    latest_fees = top_k_per_group(
        fees, "customer_id", 1, desc_nulls_last("created_at"), "fee_id"
    )
    payments = changes.join(
        bank.payments("customer_id", "amount", "paid_at"), "payment_id", "left"
    )
    outcome = first_matching_label(
        unknown_payment=isnull("customer_id"),
        no_fee=isnull("fee_id"),
        otherwise="logged",
    )
    return (
        join_aggregate(payments, latest_fees, "customer_id")
        .select(
            "change_id",
            "payment_id",
            outcome.alias("outcome"),
            "fee_id",
            (col("amount") * col("installment_count"))
            .cast(TOTAL)
            .alias("logged_amount"),
            "paid_at",
        )
        .withColumns(nullify_unless(col("outcome") == "logged", "paid_at"))
    )
