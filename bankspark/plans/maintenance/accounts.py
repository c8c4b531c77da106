"""Recurring jobs on accounts and loans."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bankspark.functions.columns import alias_columns, status_is
from bankspark.functions.dates import BUSINESS_DATE
from bankspark.functions.money import round_to_cents, coalesce_counts, coalesce_totals
from bankspark.functions.pricing import rate_literal
from bankspark.plans.balances import zero_account_balances, reprice_fees
from bankspark.plans.maintenance import policies
from bankspark.plans.maintenance.sweeps import update_statuses
from bankspark.sources.run import Run

INTEREST_CREDITS = "interest_credits"


def apply_investment_interest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    rate: Decimal = Decimal("0.01"),
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Credit interest to active investment accounts for the month of ``as_of`` and reprice their fees.

    Idempotent per month. Returns that month's credits.
    """
    if rate < 0:
        raise ValueError(f"the monthly rate must not be negative, got {rate}")
    run = Run(spark, source, target)
    month = as_of.replace(day=1)
    if run.begin(f"interest {month}"):
        _credit_interest(run, rate, month)
        run.commit()
    return run.bank.table(INTEREST_CREDITS).filter(col("month") == month).drop("month")


def _credit_interest(run: Run, rate: Decimal, month: date) -> None:
    new_balance = round_to_cents(col("balance") * (1 + rate_literal(rate)))
    is_eligible = status_is("active") & (col("account_type") == "investment")
    accounts = run.bank.accounts(
        *alias_columns(old_balance="balance", new_balance=new_balance),
        where=is_eligible,
    )
    run.merge("accounts", accounts, "account_id", balance="new_balance")

    fee_totals = reprice_fees(
        run, f"{INTEREST_CREDITS}_fees", accounts
    ).withColumnRenamed("new_totals", "repriced_total")
    credited_accounts = accounts.join(fee_totals, "account_id", "left").select(
        *accounts.columns,
        *coalesce_counts("fees_repriced"),
        *coalesce_totals("repriced_total"),
        lit(month).alias("month"),
    )
    run.append(INTEREST_CREDITS, credited_accounts)


def reset_negative_accounts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write off overdrawn accounts: zero and block them, block their cards and reprice their fees."""
    run = Run(spark, source, target)
    overdrawn = run.bank.table("accounts").filter(col("balance") < 0)
    write_offs = zero_account_balances(run, "account_write_offs", overdrawn, "blocked")
    run.commit()
    return write_offs.select(
        "account_id",
        "old_status",
        *alias_columns(written_off=-col("old_balance"), cards_blocked="cards_changed"),
        "fees_repriced",
        *alias_columns(fees_waived="old_totals"),
    )


def block_negative_accounts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Block overdrawn accounts without changing their balances or cards, and return the newly blocked accounts."""
    run = Run(spark, source, target)
    rule = policies.overdrawn_account_rule()
    accounts = update_statuses(run, "accounts", rule)
    run.commit()
    return accounts.filter(rule.name).select(
        "account_id", "customer_id", "balance", "old_status", "new_status"
    )


def close_repaid_loans(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Mark loans with no outstanding balance as paid off, and return all loans, including unchanged ones."""
    run = Run(spark, source, target)
    loans = update_statuses(run, "loans", policies.loan_payoff_rule())
    run.commit()
    return loans.select("loan_id", "account_id", "old_status", "new_status")
