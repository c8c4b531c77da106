"""Accounts receivable reports: outstanding balances, aging and billing errors."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    isnull,
    least,
    lit,
    size,
    struct,
    transform,
    trunc,
)

from bankspark.functions.columns import first_matching_label, alias_columns, status_is
from bankspark.functions.dates import (
    BUSINESS_DATE,
    add_months,
    truncate_to_day,
    truncate_to_month,
    month_range,
)
from bankspark.functions.money import (
    array_sum,
    zero_if_null,
    percent,
    total,
    sum_or_zero,
)
from bankspark.model.schemas import MONEY
from bankspark.operators.joins import join_aggregate
from bankspark.operators.ordered import OrderedGroups
from bankspark.sources.bank import Bank, Source

# Inclusive upper bound on days past due for each bucket; anything older is ``over_90``.
AGE_BUCKETS = {"not_due": 0, "up_to_30": 30, "up_to_60": 60, "up_to_90": 90}
ARREARS_BUCKETS = {"not_due": 0, "1_30": 30, "31_60": 60, "61_90": 90}


def fee_aging_report(
    spark: SparkSession, source: Source, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Sum outstanding pending and overdue fees, net of completed payments, by branch, currency and aging bucket.

    Branch and currency default to ``none`` when they are null or the card is unknown.
    """
    bank = Bank.open(spark, source)
    days_past_due = datediff(lit(as_of), "due_on")
    age = first_matching_label(
        **{bucket: days_past_due <= days for bucket, days in AGE_BUCKETS.items()},
        otherwise="over_90",
    )
    return (
        bank.fees(
            "card_id", "due_on", "total_amount", where=status_is("pending", "overdue")
        )
        .join(_sum_completed_payments_per_fee(bank), "fee_id", "left")
        .withColumn("open", col("total_amount") - zero_if_null("paid"))
        .filter(col("open") > 0)
        .join(bank.cards("branch_code", "currency"), "card_id", "left")
        .fillna("none", ["branch_code", "currency"])
        .groupBy("branch_code", "currency", age.alias("age"))
        .agg(
            count("*").alias("fee_count"),
            total("open").alias("open_total"),
            F.min("due_on").alias("oldest_due_on"),
        )
    )


def bill_payment_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each fee's completed payments to its bills, oldest first (FIFO).

    Stored bills are each credited with the full payment amount, which overstates the total paid on
    fees with multiple bills. ``overcredited`` is a bill's ``amount_paid`` minus its allocation.
    """
    bank = Bank.open(spark, source)
    amount_due = greatest("amount_due", lit(0))
    bills = bank.bills("fee_id", "cutoff_on", "amount_due", "amount_paid")
    with_running_due = (
        OrderedGroups.of(bills, "fee_id", "cutoff_on", "bill_id")
        .with_running_total("due_so_far", amount_due)
        .rows
    )
    available_amount = zero_if_null("paid") - (col("due_so_far") - amount_due)
    allocated = least(amount_due, greatest(available_amount, lit(0)))
    return join_aggregate(
        with_running_due, _sum_completed_payments_per_fee(bank), "fee_id"
    ).select(
        *bills.columns,
        allocated.cast(MONEY).alias("allocated"),
        (amount_due - allocated).cast(MONEY).alias("still_due"),
        (col("amount_paid") - allocated).cast(MONEY).alias("overcredited"),
    )


def double_billed_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate bills to cancel: all but the lowest ``bill_id`` for each fee and month."""
    bills = Bank.open(spark, source).bills(
        "fee_id", truncate_to_month("cutoff_on").alias("month_start"), "amount_due"
    )
    dedup_keys = ["fee_id", "month_start"]
    duplicate_groups = (
        bills.groupBy(dedup_keys)
        .agg(F.min("bill_id").alias("first_bill_id"), count("*").alias("bill_count"))
        .filter(col("bill_count") > 1)
    )
    duplicates = join_aggregate(bills, duplicate_groups, dedup_keys, "inner").filter(
        col("bill_id") != col("first_bill_id")
    )
    return duplicates.select(*bills.columns, "first_bill_id", "bill_count")


def loan_vintage_arrears(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = BUSINESS_DATE,
    late_days: int = 90
) -> DataFrame:
    """Summarize loan arrears by disbursement quarter (vintage) to show credit risk trends.

    A loan is at risk if it has an outstanding balance and an installment has been in arrears for
    more than ``late_days`` days.
    """
    arrears = F.filter(
        "installments", lambda installment: installment["status"] == "arrears"
    )
    is_open = col("remaining") > 0
    is_at_risk = is_open & (
        datediff(lit(as_of), array_min(arrears["due_on"])) > late_days
    )
    return (
        Bank.open(spark, source)
        .table("loans")
        .filter(truncate_to_day("disbursed_at") <= as_of)
        .groupBy(
            trunc(truncate_to_day("disbursed_at"), "quarter").alias("quarter_start")
        )
        .agg(
            count("*").alias("loan_count"),
            total("principal").alias("principal_total"),
            sum_or_zero("remaining", is_open).alias("remaining_total"),
            count_if(is_at_risk).alias("loans_at_risk"),
            sum_or_zero("remaining", is_at_risk).alias("remaining_at_risk"),
        )
        .withColumn("at_risk_percent", percent("remaining_at_risk", "remaining_total"))
    )


def loan_roll_rates(
    spark: SparkSession,
    source: Source,
    *,
    first_month: date = date(2023, 7, 1),
    last_month: date = BUSINESS_DATE
) -> DataFrame:
    """Compute loan transitions between arrears buckets across consecutive month ends.

    Loans are tracked from disbursement. A loan's month-end bucket is determined by its oldest
    unpaid installment at that date, or is ``repaid`` if there is none. ``unpaid_amount`` is the
    balance at the previous month end, and ``roll_rate`` is the fraction of loans in ``from_bucket``
    that moved to ``to_bucket``.
    """

    def build_snapshot(month_end: Column) -> Column:
        unpaid = F.filter(
            "installments",
            lambda entry: entry["paid_on"].isNull() | (entry["paid_on"] > month_end),
        )
        days_past_due = datediff(month_end, array_min(unpaid["due_on"]))
        return struct(
            *alias_columns(
                month_end=month_end,
                days=days_past_due,
                unpaid=array_sum(unpaid["amount"]),
            )
        )

    def assign_bucket(days_column: str) -> Column:
        conditions = {
            name: col(days_column) <= limit for name, limit in ARREARS_BUCKETS.items()
        }
        return first_matching_label(
            repaid=isnull(days_column), **conditions, otherwise="over_90"
        )

    month_ends = lit(
        [
            add_months(month, 1) - timedelta(1)
            for month in month_range(first_month, last_month)
        ]
    )
    snapshot_dates = F.filter(
        month_ends, lambda month_end: month_end >= truncate_to_day("disbursed_at")
    )
    loans = Bank.open(spark, source).loans(
        transform(snapshot_dates, build_snapshot).alias("before")
    )
    transitions = loans.select(
        inline(
            arrays_zip("before", F.slice("before", 2, size("before")).alias("after"))
        )
    )
    from_bucket_count = F.sum("loan_count").over(
        Window.partitionBy("month_end", "from_bucket")
    )
    return (
        transitions.filter("before.days IS NOT NULL AND after IS NOT NULL")
        .groupBy(
            "after.month_end",
            *alias_columns(
                from_bucket=assign_bucket("before.days"),
                to_bucket=assign_bucket("after.days"),
            ),
        )
        .agg(
            count("*").alias("loan_count"),
            total("before.unpaid").alias("unpaid_amount"),
        )
        .withColumn("roll_rate", col("loan_count") / from_bucket_count)
    )


def _sum_completed_payments_per_fee(bank: Bank) -> DataFrame:
    payments = bank.payments("fee_id", "amount", where=status_is("completed"))
    return payments.groupBy("fee_id").agg(total("amount").alias("paid"))
