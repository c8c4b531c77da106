"""Downstream updates shared by the jobs that change account balances."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from bankspark.functions.columns import alias_columns
from bankspark.functions.money import total, coalesce_counts, coalesce_totals
from bankspark.functions.pricing import banded_price
from bankspark.model.schemas import MONEY
from bankspark.operators.joins import left_join_all
from bankspark.sources.bank import Bank
from bankspark.sources.run import Run


def compute_balance_based_fees(bank: Bank, balances: DataFrame) -> DataFrame:
    """Recompute the card fee totals of the given accounts from their ``new_balance``.

    Each fee is priced with its own stored band and discount, and is excluded unless both have a rate.
    """
    bands = bank.codes("band", band_rate="rate").dropna()
    discounts = bank.codes("discount", discount_rate="rate").dropna()
    return (
        bank.fees(
            "card_id",
            "band_code",
            "discount_code",
            *alias_columns(old_total="total_amount"),
        )
        .join(bank.cards("account_id").join(balances, "account_id"), "card_id")
        .join(bands, "band_code")
        .join(discounts, "discount_code")
        .select(
            "fee_id",
            "account_id",
            "old_total",
            banded_price("new_balance", "band_rate", "discount_rate").alias(
                "new_total"
            ),
        )
    )


def reprice_fees(run: Run, log_table: str, accounts: DataFrame) -> DataFrame:
    """Reprice the fees of the accounts whose ``new_balance`` differs from their ``old_balance``.

    Returns the ``fees_repriced`` count and the ``old_totals`` and ``new_totals`` per account.
    """
    changed_accounts = accounts.filter(col("new_balance") != col("old_balance"))
    fees = run.record(log_table, compute_balance_based_fees(run.bank, changed_accounts))
    run.merge("fees", fees, "fee_id", total_amount="new_total")
    return fees.groupBy("account_id").agg(
        *alias_columns(
            fees_repriced=count("*"),
            old_totals=total("old_total"),
            new_totals=total("new_total"),
        )
    )


def zero_account_balances(
    run: Run, log_table: str, accounts: DataFrame, status: str
) -> DataFrame:
    """Zero the account balances, set ``status`` on the accounts and their cards, and reprice their fees.

    Returns the per-account change summary that is appended to ``log_table``.
    """
    accounts = accounts.select(
        "account_id",
        *alias_columns(
            old_status="status", old_balance="balance", new_balance=lit(0).cast(MONEY)
        ),
    )
    card_counts = (
        run.bank.cards("account_id", where=~col("status").eqNullSafe(status))
        .groupBy("account_id")
        .agg(count("*").alias("cards_changed"))
    )
    fee_totals = reprice_fees(run, f"{log_table}_fees", accounts)
    summary = left_join_all(accounts, "account_id", card_counts, fee_totals).select(
        *accounts.columns,
        *coalesce_counts("cards_changed", "fees_repriced"),
        *coalesce_totals("old_totals"),
    )
    zeroed_accounts = run.record(log_table, summary)
    run.merge(
        "accounts",
        zeroed_accounts,
        "account_id",
        balance="new_balance",
        status=lit(status),
    )
    run.merge("cards", zeroed_accounts, "account_id", status=lit(status))
    return zeroed_accounts
