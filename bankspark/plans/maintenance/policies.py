"""Maintenance business rules shared by the standalone jobs and the schedules."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from bankspark.functions.columns import is_true, status_is
from bankspark.functions.dates import add_months, in_month
from bankspark.functions.money import zero_if_null
from bankspark.operators.changes import (
    StatusRule,
    build_table_rows,
    assign_sequential_ids,
)
from bankspark.sources.bank import Bank
from bankspark.sources.scratch import materialize

MAX_OVERDUE_FEES = 3
PENDING_MONTHS = 12
HISTORY_MONTHS = 12
DORMANT_MONTHS = 6
RENEWAL_NOTICE_MONTHS = 3
RENEWAL_MONTHS = 36
DAYS_TO_PAY = 15


def loan_payoff_rule() -> StatusRule:
    """Mark loans with a remaining balance of exactly zero as paid off, even if they were never disbursed."""
    return StatusRule("close_loans", "paid_off", col("remaining") == 0)


def overdue_payment_rule(day: date) -> StatusRule:
    """Mark payments pending for more than a year as overdue."""
    is_before_cutoff = col("paid_at") < add_months(day, -PENDING_MONTHS)
    return StatusRule(
        "age_payments", "overdue", status_is("pending") & is_before_cutoff
    )


def fee_reset_rule(day: date) -> StatusRule:
    """Reset unpaid, past-due fees to pending, including those marked overdue."""
    return StatusRule(
        "reset_fees", "pending", (col("due_on") < day) & ~status_is("paid")
    )


def overdrawn_account_rule() -> StatusRule:
    """Block overdrawn accounts, regardless of status."""
    return StatusRule("block_accounts", "blocked", col("balance") < 0)


def delinquent_card_rule(max_overdue: int = MAX_OVERDUE_FEES) -> StatusRule:
    """Block cards with more than ``max_overdue`` overdue fees, regardless of status. Requires ``with_overdue_fees``."""
    return StatusRule("block_delinquent", "blocked", col("overdue_fees") > max_overdue)


def overdrawn_card_rule() -> StatusRule:
    """Block active cards with a negative balance."""
    return StatusRule(
        "block_overdrawn", "blocked", status_is("active") & (col("balance") < 0)
    )


def daily_expiry_rule(day: date) -> StatusRule:
    """Expire cards past their expiry date, skipping those with a null status."""
    return StatusRule(
        "expire_cards", "expired", (col("expires_on") < day) & isnotnull("status")
    )


def daily_card_rules(day: date) -> list[StatusRule]:
    """Return the daily card rules, ordered so that expiry takes precedence over a delinquency block."""
    return [delinquent_card_rule(), daily_expiry_rule(day), overdrawn_card_rule()]


def monthly_expiry_rule(day: date) -> StatusRule:
    """Expire cards on or after their expiry date. Unlike the daily rule, this includes that date and null statuses."""
    return StatusRule("expire", "expired", col("expires_on") <= day)


def dormancy_rules(day: date) -> list[StatusRule]:
    """Deactivate cards with no recent fee payment and reactivate those with one. Requires ``with_last_payment``."""
    has_recent_payment = is_true(col("last_paid_at") > add_months(day, -DORMANT_MONTHS))
    return [
        StatusRule("deactivate", "inactive", status_is("active") & ~has_recent_payment),
        StatusRule("reactivate", "active", status_is("inactive") & has_recent_payment),
    ]


def is_stale_history(day: date) -> Column:
    """Return whether a row change is a payment's initial history entry and more than a year old."""
    is_initial = (col("entity") == "payment") & (col("old_status") == "initial")
    return is_true(is_initial & (col("changed_at") < add_months(day, -HISTORY_MONTHS)))


def with_overdue_fees(bank: Bank, cards: DataFrame) -> DataFrame:
    """Add ``overdue_fees``, the number of overdue fees on each card."""
    overdue_counts = (
        bank.fees("card_id", where=status_is("overdue")).groupBy("card_id").count()
    )
    return cards.join(overdue_counts, "card_id", "left").select(
        *cards.columns, zero_if_null("count").alias("overdue_fees")
    )


def with_last_payment(bank: Bank, cards: DataFrame) -> DataFrame:
    """Add ``last_paid_at``, the timestamp of each card's latest fee payment, regardless of payment status."""
    last_payments = (
        bank.table("payments")
        .groupBy("fee_id")
        .agg(F.max("paid_at").alias("paid_at"))
        .join(bank.fees("card_id"), "fee_id")
        .groupBy("card_id")
        .agg(F.max("paid_at").alias("last_paid_at"))
    )
    return cards.join(last_payments, "card_id", "left")


def apply_card_renewals(cards: DataFrame, day: date) -> DataFrame:
    """Extend cards that expire soon or have already expired, adding a ``renew`` flag and ``old_expires_on``."""
    expires_on = col("expires_on")
    is_due = expires_on <= add_months(day, RENEWAL_NOTICE_MONTHS)
    new_expires_on = when(is_due, F.add_months(expires_on, RENEWAL_MONTHS)).otherwise(
        expires_on
    )
    return cards.withColumns(
        {"renew": is_due, "old_expires_on": expires_on, "expires_on": new_expires_on}
    )


def build_new_bills(bank: Bank, day: date) -> DataFrame:
    """Build a bill for the base amount of each active fee that has no bill with a cutoff in the month of ``day``."""
    billed_fee_ids = (
        bank.table("fee_bills")
        .filter(in_month("cutoff_on", day))
        .select("fee_id")
        .distinct()
    )
    unbilled_fees = materialize(
        bank.fees("base_amount", where=col("active")).join(
            billed_fee_ids, "fee_id", "anti"
        )
    )
    return build_table_rows(
        "fee_bills",
        assign_sequential_ids(unbilled_fees, "fee_id", bank.used_ids("fee_bills")),
        "bill_id",
        "fee_id",
        billed_amount="base_amount",
        amount_due="base_amount",
        cutoff_on=lit(day),
        due_on=lit(day + timedelta(DAYS_TO_PAY)),
    )
