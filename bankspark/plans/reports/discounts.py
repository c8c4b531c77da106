"""Reports on discounts and interest bands."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, isnotnull, when

from bankspark.functions.columns import is_true, alias_columns
from bankspark.functions.dates import in_year, newest_first
from bankspark.functions.money import (
    array_sum,
    zero_if_null,
    round_to_cents,
    total,
    coalesce_counts,
    coalesce_totals,
)
from bankspark.model.schemas import MONEY, TOTAL
from bankspark.operators.joins import join_aggregate, tiled_join
from bankspark.operators.ranking import top_k, top_k_per_group
from bankspark.plans.relations import (
    get_card_account_links,
    get_granted_discounts,
    sums,
)
from bankspark.sources.bank import Bank, Source
from bankspark.sources.scratch import materialize


def tariff_usage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate fees by discount and interest band, compute discount costs, and flag invalid rates."""
    bank = Bank.open(spark, source)
    usage = (
        bank.table("fees")
        .groupBy(*alias_columns(discount="discount_code", band="band_code"))
        .agg(count("*").alias("fee_count"), total("total_amount").alias("charged"))
        .unpivot(["fee_count", "charged"], ["discount", "band"], "kind", "code")
        .groupBy("code", "kind")
        .agg(*sums("fee_count"), total("charged").alias("fee_total"))
    )
    kind, rate = col("kind"), col("rate")
    return (
        bank.table("lookups")
        .filter(kind.isin("discount", "band"))
        .join(usage, ["code", "kind"], "left")
        .select(
            "code",
            "kind",
            "rate",
            is_true((rate <= 0) | (rate > 1)).alias("invalid_rate"),
            *coalesce_counts("fee_count"),
            *coalesce_totals("fee_total"),
            when(
                kind == "discount",
                round_to_cents(zero_if_null("fee_total") * rate, TOTAL),
            ).alias("discount_cost"),
        )
    )


def yearly_discount_report(
    spark: SparkSession, source: Source, *, year: int = 2024
) -> DataFrame:
    """Return the usage count, distinct card count and total amount for each active discount in ``year``."""
    bank = Bank.open(spark, source)
    usage = (
        get_granted_discounts(bank, "card_id")
        .filter(in_year("applied_at", year))
        .groupBy("discount_code")
        .agg(
            count("*").alias("use_count"),
            count_distinct("card_id").alias("card_count"),
            total("discount_amount").alias("discount_total"),
        )
    )
    return (
        bank.lookups("discount", "title", "active")
        .filter("active")
        .join(usage, "discount_code", "left")
        .select(
            "discount_code",
            "title",
            *coalesce_counts("use_count", "card_count"),
            *coalesce_totals("discount_total"),
        )
    )


def discounts_by_customer_and_category(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Aggregate fees and granted discounts by cardholder and card category, with subtotals for each."""
    bank = Bank.open(spark, source)
    totals = (
        bank.fees(
            "card_id", array_sum(col("applied_discounts.amount")).alias("granted")
        )
        .groupBy("card_id")
        .agg(count("*").alias("fee_count"), *sums("granted"))
        .join(bank.cards("customer_id", "category"), "card_id")
        .groupBy("customer_id", "category")
        .agg(*sums("fee_count"), total("granted").alias("discount_total"))
    )
    category_totals = totals.groupBy("category").agg(
        F.sum("fee_count").alias("category_fee_count"),
        total("discount_total").alias("category_discount_total"),
    )
    customer_total = (
        F.sum("discount_total").over(Window.partitionBy("customer_id")).cast(TOTAL)
    )
    totals = totals.withColumn("customer_discount_total", customer_total)
    return join_aggregate(totals, category_totals, "category", "inner").select(
        *totals.columns, *category_totals.columns[1:]
    )


def fee_discount_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Join each fee to every discount granted on the same card, once per linked account.

    The output grows with the product of a card's fee and discount counts, so a tiled join
    distributes skewed cards across multiple tasks.
    """
    bank = Bank.open(spark, source)
    owners = get_card_account_links(bank).join(
        bank.accounts("customer_id"), "account_id"
    )
    discounts = (
        get_granted_discounts(bank, "card_id")
        .withColumnRenamed("fee_id", "granted_fee_id")
        .drop("applied_at")
    )
    return tiled_join(
        bank.fees("card_id", "base_amount"),
        discounts.join(owners, "card_id"),
        "card_id",
    ).select(
        "fee_id",
        "granted_fee_id",
        "entry_no",
        "account_id",
        "customer_id",
        "base_amount",
        "discount_code",
        "discount_amount",
    )


def latest_fees_with_discounts(
    spark: SparkSession, source: Source, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` rows of fees, latest first, joined to their card's discounts since fee creation.

    Each fee produces at least one row, so fees can be limited to the latest ``k`` before the join.
    """
    bank = Bank.open(spark, source)
    holders = bank.cards("card_number", "customer_id").join(
        bank.customers("full_name", "customer_type"), "customer_id"
    )
    latest_fees = (
        bank.fees(
            "card_id",
            "created_at",
            "fee_type",
            "base_amount",
            where=isnotnull("created_at"),
        )
        .join(holders, "card_id")
        .orderBy(desc("created_at"), "fee_id")
        .limit(k)
    )
    latest_fees = materialize(latest_fees)
    discount_columns = [
        "granted_fee_id",
        "entry_no",
        "discount_code",
        "discount_amount",
    ]
    sort_keys = [*newest_first("created_at"), "fee_id", "granted_fee_id", "entry_no"]
    subsequent_discounts = (
        get_granted_discounts(bank, "card_id")
        .withColumnRenamed("fee_id", "granted_fee_id")
        .join(latest_fees, "card_id")
        .filter(col("applied_at") >= col("created_at"))
        .orderBy(sort_keys)
        .limit(k)
        .select("fee_id", *discount_columns)
    )
    joined = latest_fees.join(subsequent_discounts, "fee_id", "left").select(
        "fee_id",
        "created_at",
        "fee_type",
        "base_amount",
        "card_number",
        "full_name",
        "customer_type",
        *discount_columns,
    )
    return top_k(joined, k, *sort_keys)


def latest_applied_discounts(
    spark: SparkSession, source: Source, *, k: int = 5
) -> DataFrame:
    """Return the latest ``k`` uses of each discount, with the fee's base and net amounts."""
    bank = Bank.open(spark, source)
    holders = bank.cards("card_number", "customer_id").join(
        bank.customers("full_name"), "customer_id"
    )
    discounts = (
        get_granted_discounts(bank, "card_id", "base_amount")
        .filter(isnotnull("applied_at"))
        .join(holders, "card_id")
    )
    return top_k_per_group(
        discounts, "discount_code", k, desc("applied_at"), "fee_id", "entry_no"
    ).select(
        "discount_code",
        "place",
        "fee_id",
        "applied_at",
        "card_number",
        "full_name",
        "base_amount",
        "discount_amount",
        (col("base_amount") - col("discount_amount")).cast(MONEY).alias("net_amount"),
    )
