"""Reports on cards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    lit,
    right,
    when,
)

from bankspark.functions.columns import is_true, alias_columns, status_is
from bankspark.functions.dates import BUSINESS_DATE, in_period, in_year
from bankspark.functions.money import total, coalesce_counts, coalesce_totals
from bankspark.operators.joins import left_join_all
from bankspark.plans.relations import get_card_account_links, get_card_tiers, sums
from bankspark.sources.bank import Bank, Source


def active_card_directory(spark: SparkSession, source: Source) -> DataFrame:
    """List active cards with each linked account and its owner's contact details, sorted by owner name.

    A card with no matching account still appears once, with null account and owner columns.
    """
    bank = Bank.open(spark, source)
    owners = (
        get_card_account_links(bank, where=status_is("active"))
        .join(
            bank.accounts("customer_id", *alias_columns(account_balance="balance")),
            "account_id",
        )
        .join(bank.customers("full_name", "phone"), "customer_id", "left")
    )
    return (
        bank.cards(
            "card_number",
            "card_type",
            *alias_columns(card_balance="balance"),
            where=status_is("active"),
        )
        .join(bank.codes("card_type", type_title="title"), "card_type", "left")
        .join(owners, "card_id", "left")
        .select(
            "card_id",
            "account_id",
            "card_number",
            "type_title",
            "card_balance",
            "account_balance",
            "customer_id",
            "full_name",
            "phone",
        )
        .orderBy("full_name", "card_id", "account_id")
    )


def card_pricing_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each card's tier attributes and the discount that would apply to a new fee."""
    return get_card_tiers(Bank.open(spark, source))


def card_validity_report(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = BUSINESS_DATE,
    expiry_warning_days: int = 30,
    issued_from: date = date(2024, 1, 1),
    issued_to: date = date(2024, 12, 31),
) -> DataFrame:
    """Return days to expiry per card, flagging those expiring soon, expired but active, or issued in the period."""
    bank = Bank.open(spark, source)
    days_to_expiry = datediff("expires_on", lit(as_of))
    return (
        bank.table("cards")
        .join(bank.customers("full_name"), "customer_id", "left")
        .select(
            "card_id",
            "card_number",
            "full_name",
            "expires_on",
            days_to_expiry.alias("days_to_expiry"),
            days_to_expiry.between(0, expiry_warning_days).alias("expiring_soon"),
            is_true((days_to_expiry < 0) & status_is("active")).alias(
                "expired_but_active"
            ),
            is_true(in_period("issued_at", issued_from, issued_to)).alias(
                "issued_in_period"
            ),
        )
    )


def past_due_cards_report(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = BUSINESS_DATE,
    year: int = 2024,
) -> DataFrame:
    """List active cards with payments in ``year`` on past-due fees, sorted by fee and payment totals descending."""
    bank = Bank.open(spark, source)
    return (
        bank.payments("fee_id", "amount", where=in_year("paid_at", year))
        .groupBy("fee_id")
        .agg(count("*").alias("payment_count"), total("amount").alias("paid"))
        .join(
            bank.fees("card_id", "total_amount", where=col("due_on") < as_of), "fee_id"
        )
        .groupBy("card_id")
        .agg(
            *alias_columns(
                fee_count=count("*"),
                fee_total=total("total_amount"),
                paid_total=total("paid"),
            ),
            *sums("payment_count"),
        )
        .join(
            bank.cards("customer_id", "card_number", where=status_is("active")),
            "card_id",
        )
        .join(bank.customers("full_name"), "customer_id")
        .withColumn("last_four", right("card_number", lit(4)))
        .select(
            "card_id",
            "full_name",
            "last_four",
            "fee_count",
            "fee_total",
            "payment_count",
            "paid_total",
        )
        .orderBy(desc("fee_total"), desc("paid_total"), "card_id")
    )


def card_fee_summary(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2027, 1, 1),
) -> DataFrame:
    """Summarize each card's fees, billed amounts, and completed payments (all-time and within the period)."""
    bank = Bank.open(spark, source)
    billed_per_fee = (
        bank.table("fee_bills")
        .groupBy("fee_id")
        .agg(total("billed_amount").alias("billed"))
    )
    in_range = in_period("paid_at", first_day, last_day).alias("in_range")
    paid_per_fee = (
        bank.payments("fee_id", "amount", in_range, where=status_is("completed"))
        .groupBy("fee_id")
        .agg(
            total("amount").alias("paid_total"),
            total("amount", col("in_range")).alias("paid_in_period"),
        )
    )
    per_card = (
        left_join_all(
            bank.fees("card_id", "status", "installment_count"),
            "fee_id",
            billed_per_fee,
            paid_per_fee,
        )
        .groupBy("card_id")
        .agg(
            count("*").alias("fee_count"),
            count_if(status_is("overdue")).alias("overdue_fees"),
            F.sum(when(isnotnull("billed"), col("installment_count"))).alias(
                "billed_installments"
            ),
            total("billed").alias("billed_total"),
            *sums("paid_total", "paid_in_period"),
        )
    )
    return left_join_all(bank.cards(), "card_id", per_card).select(
        "card_id",
        *coalesce_counts("fee_count", "overdue_fees"),
        "billed_installments",
        "billed_total",
        *coalesce_totals("paid_total", "paid_in_period"),
    )


def card_fees_by_due_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fee count and total per card and due date."""
    bank = Bank.open(spark, source)
    return (
        bank.table("fees")
        .groupBy("card_id", "due_on")
        .agg(count("*").alias("fee_count"), total("total_amount").alias("fee_total"))
        .join(bank.cards(), "card_id")
    )
