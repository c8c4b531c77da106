"""Joins and aggregations over the banking model, shared by reports and jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode

from bankspark.functions.columns import explode_distinct_pair, alias_columns
from bankspark.functions.pricing import tier_discount_code
from bankspark.sources.bank import Bank


def get_card_account_links(
    bank: Bank, *card_columns: str | Column, where: Column | None = None
) -> DataFrame:
    """Return one row per card and distinct linked account (primary or secondary), as ``account_id``."""
    account_id = explode_distinct_pair("account_id", "second_account_id").alias(
        "account_id"
    )
    return bank.cards(*card_columns, account_id, where=where)


def get_card_owners(bank: Bank, *card_columns: str) -> DataFrame:
    """Return one row per card and linked account with a known owner, including the owner's id and name."""
    card_accounts = get_card_account_links(bank, *card_columns).join(
        bank.accounts("customer_id"), "account_id"
    )
    return card_accounts.join(bank.customers("full_name"), "customer_id")


def get_card_tiers(bank: Bank) -> DataFrame:
    """Return the tier attributes and resulting ``discount_code`` for each card with a known holder."""
    tier_columns = ["customer_type", "card_level", "card_type"]
    cards = bank.table("cards").join(bank.customers("customer_type"), "customer_id")
    return cards.select(
        "card_id",
        "customer_id",
        *tier_columns,
        tier_discount_code(*tier_columns).alias("discount_code"),
    )


def with_card_columns(bank: Bank, df: DataFrame, *card_columns: str) -> DataFrame:
    """Add card columns by joining through ``fee_id``, dropping rows without a matching fee and card.

    Both joins are plain many-to-one joins, so adaptive query execution (AQE) can split skewed partitions.
    """
    return df.join(bank.fees("card_id"), "fee_id").join(
        bank.cards(*card_columns), "card_id"
    )


def aggregate_by_card(
    bank: Bank, df: DataFrame, card_columns: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate ``df`` by card columns joined through ``fee_id``, dropping rows without a matching card.

    Each aggregate must be able to re-aggregate its own output. Rows are pre-aggregated per fee and per
    card, reusing the shuffles the joins already need, so a skewed key is reduced to one row before each join.
    """
    per_fee = df.groupBy("fee_id").agg(*aggregates)
    per_card = (
        per_fee.join(bank.fees("card_id"), "fee_id").groupBy("card_id").agg(*aggregates)
    )
    return (
        per_card.join(bank.cards(*card_columns), "card_id")
        .groupBy(card_columns)
        .agg(*aggregates)
    )


def sum_by_customer(
    customer_mapping: DataFrame, df: DataFrame, **measures: Column
) -> DataFrame:
    """Aggregate ``df`` per join key, then sum the results per customer.

    ``customer_mapping`` has two columns: the join key, followed by ``customer_id``.
    """
    join_key = customer_mapping.columns[0]
    per_key = df.groupBy(join_key).agg(*alias_columns(**measures))
    return (
        per_key.join(customer_mapping, join_key)
        .groupBy("customer_id")
        .agg(*sums(*measures))
    )


def sums(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def get_granted_discounts(bank: Bank, *fee_columns: str) -> DataFrame:
    """Return one row per discount applied to a fee, with its 1-based array position as ``entry_no``."""
    discounts = bank.fees(*fee_columns, posexplode("applied_discounts"))
    return discounts.select(
        "fee_id",
        *fee_columns,
        (col("pos") + 1).alias("entry_no"),
        "col.discount_code",
        col("col.amount").alias("discount_amount"),
        "col.applied_at",
    )


def count_transfers_per_account(bank: Bank, where: Column | None = None) -> DataFrame:
    """Count each account's incoming and outgoing transfers as ``transfer_count``; a self-transfer counts once."""
    transfers = bank.transfers("source_account_id", "target_account_id", where=where)
    account_ids = transfers.select(
        explode_distinct_pair("source_account_id", "target_account_id").alias(
            "account_id"
        )
    )
    return account_ids.groupBy("account_id").agg(count("*").alias("transfer_count"))
