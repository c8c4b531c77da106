"""Reports on accounts and the transfers between them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnotnull

from bankspark.functions.columns import explode_distinct_pair
from bankspark.functions.dates import BUSINESS_DATE, add_months, truncate_to_month
from bankspark.functions.money import zero_if_null, sum_or_zero
from bankspark.model.schemas import TOTAL
from bankspark.operators.joins import left_join_all
from bankspark.plans.relations import count_transfers_per_account
from bankspark.sources.bank import Bank, Source


def account_activity(
    spark: SparkSession, source: Source, *, as_of: date = BUSINESS_DATE, months: int = 1
) -> DataFrame:
    """Return each account's balance, whether it is a card's primary account, and its recent transfer count."""
    bank = Bank.open(spark, source)
    accounts = bank.accounts("customer_id", "account_number", "balance")
    card_counts = bank.table("cards").groupBy("account_id").count()
    transfer_counts = count_transfers_per_account(
        bank, where=col("ts") >= add_months(as_of, -months)
    )
    return left_join_all(accounts, "account_id", card_counts, transfer_counts).select(
        *accounts.columns,
        isnotnull("count").alias("has_card"),
        zero_if_null("transfer_count").alias("recent_transfers"),
    )


def monthly_account_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Return inflows, outflows, and opening and closing balances per account and month.

    The stored balance already includes every transfer, so earlier balances are computed backward from
    it. Transfer charges are debited from the source account. Transfers without a timestamp or without
    a positive amount are excluded.
    """
    bank = Bank.open(spark, source)
    is_valid = isnotnull("ts") & (col("amount") > 0)
    transfers = bank.transfers(
        "source_account_id",
        "target_account_id",
        "amount",
        "charge",
        "ts",
        where=is_valid,
    )
    account_id = col("account_id")
    monthly_totals = (
        transfers.withColumn(
            "account_id",
            explode_distinct_pair("source_account_id", "target_account_id"),
        )
        .groupBy("account_id", truncate_to_month("ts").alias("month_start"))
        .agg(
            count("*").alias("transfer_count"),
            sum_or_zero("amount", account_id == col("target_account_id")).alias(
                "money_in"
            ),
            sum_or_zero(
                expr("amount + charge"), account_id == col("source_account_id")
            ).alias("money_out"),
        )
    )
    net_flow = col("money_in") - col("money_out")
    latest_first_window = Window.partitionBy("account_id").orderBy(desc("month_start"))
    opening_balance = col("balance") - F.sum(net_flow).over(latest_first_window)
    return monthly_totals.join(bank.accounts("balance"), "account_id").select(
        *monthly_totals.columns,
        opening_balance.cast(TOTAL).alias("opening_balance"),
        (opening_balance + net_flow).cast(TOTAL).alias("closing_balance"),
    )
