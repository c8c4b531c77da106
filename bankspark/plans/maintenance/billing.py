"""Recurring jobs on fees, bills and payments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bankspark.functions.columns import status_is
from bankspark.functions.dates import BUSINESS_DATE
from bankspark.functions.money import total
from bankspark.plans.maintenance import policies
from bankspark.plans.maintenance.sweeps import purge_history, update_statuses
from bankspark.sources.bank import Bank
from bankspark.sources.run import Run

FEE_TOTAL_REPORT = "fee_total_report"
PENDING_FEE_REPORT = "pending_fee_report"
CUSTOMER_PAYMENT_REPORT = "customer_payment_report"


def generate_monthly_bills(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Bill every active fee not yet billed for the month of ``as_of``, and return the new bills."""
    run = Run(spark, source, target)
    bills = run.record("fee_bills", policies.build_new_bills(run.bank, as_of))
    run.commit()
    return bills.select("fee_id", *bills.drop("fee_id").columns)


def reset_past_due_fees(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Reset unpaid past-due fees to pending, and return them.

    This also clears the overdue status that other jobs rely on, so it is excluded from all schedules.
    """
    run = Run(spark, source, target)
    rule = policies.fee_reset_rule(as_of)
    fees = update_statuses(run, "fees", rule)
    run.commit()
    return fees.filter(rule.name).select(
        "fee_id", "card_id", "due_on", "old_status", "new_status"
    )


def age_pending_payments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Mark payments pending for more than a year as overdue, and return them."""
    run = Run(spark, source, target)
    rule = policies.overdue_payment_rule(as_of)
    payments = update_statuses(run, "payments", rule)
    run.commit()
    return (
        payments.filter(rule.name)
        .select("payment_id", "customer_id", "amount", "paid_at", "new_status")
        .distinct()
    )


def purge_initial_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Purge initial payment history entries once they are a year old, and return the remaining history."""
    run = Run(spark, source, target)
    purge_history(run, as_of)
    run.commit()
    return run.bank.changes(
        "payment", "payment_id", "changed_at", "old_status", "new_status"
    )


def monthly_report_snapshots(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Append a dated snapshot to three reports: total fees, pending fees per customer and payments per customer.

    Reports that already have a snapshot for ``as_of`` are skipped. Returns that date's snapshots joined together.
    """
    run = Run(spark, source, target)
    payments = run.bank.payments("customer_id", "amount")
    reports = {
        FEE_TOTAL_REPORT: run.bank.table("fees").agg(
            total("total_amount").alias("bank_fee_total")
        ),
        PENDING_FEE_REPORT: get_pending_fee_totals(run.bank),
        CUSTOMER_PAYMENT_REPORT: payments.groupBy("customer_id").agg(
            total("amount").alias("payment_total")
        ),
    }
    for report, rows in reports.items():
        run.append(report, build_snapshot_rows(run, report, rows, as_of))
    run.commit()

    fee_total, pending_totals, payment_totals = (
        run.bank.table(report).filter(col("snapshot_on") == as_of) for report in reports
    )
    customer_totals = pending_totals.join(
        payment_totals, ["snapshot_on", "customer_id"], "full"
    )
    return customer_totals.withColumn(
        "bank_fee_total", fee_total.select("bank_fee_total").scalar()
    )


def get_pending_fee_totals(bank: Bank) -> DataFrame:
    """Return the pending fee total for each customer with pending fees."""
    pending = bank.fees("customer_id", "total_amount", where=status_is("pending"))
    return pending.groupBy("customer_id").agg(
        total("total_amount").alias("pending_total")
    )


def build_snapshot_rows(
    run: Run, report: str, rows: DataFrame, snapshot_date: date
) -> DataFrame:
    """Return the rows to append to a report for ``snapshot_date``, or no rows if that snapshot already exists."""
    snapshot = rows.select(lit(snapshot_date).alias("snapshot_on"), "*")
    return snapshot if run.begin(f"{report} {snapshot_date}") else snapshot.limit(0)
