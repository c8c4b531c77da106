"""Reports on maintenance fees and their bills."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    month,
    try_divide,
    when,
)

from bankspark.functions.columns import is_true, alias_columns, status_is
from bankspark.functions.dates import (
    BUSINESS_DATE,
    add_months,
    in_month,
    in_period,
    in_year,
    truncate_to_month,
    newest_first,
)
from bankspark.functions.money import (
    round_to_cents,
    total,
    sum_or_zero,
    coalesce_counts,
    coalesce_totals,
)
from bankspark.functions.pricing import apply_discount
from bankspark.model.schemas import MONEY, TOTAL
from bankspark.operators.joins import join_aggregate, left_join_all
from bankspark.operators.ordered import OrderedGroups
from bankspark.operators.ranking import top_k
from bankspark.plans.relations import get_card_owners, sums
from bankspark.sources.bank import Bank, Source


def fees_of_customers_with_pending_payments(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return all fees for customers with a pending payment, ranked latest first per customer."""
    bank = Bank.open(spark, source)
    fee_columns = ["total_amount", "installment_count", "created_at"]
    pending_customer_ids = (
        bank.table("payments")
        .filter(status_is("pending"))
        .select("customer_id")
        .distinct()
    )
    fees = OrderedGroups.of(
        bank.fees("customer_id", *fee_columns),
        "customer_id",
        *newest_first("created_at"),
        "fee_id",
    )
    customers = pending_customer_ids.join(bank.customers(), "customer_id")
    ranked_fees = join_aggregate(
        fees.with_row_number("place").rows, customers, "customer_id", "semi"
    )
    return ranked_fees.select("fee_id", "customer_id", "place", *fee_columns)


def cards_with_fees(spark: SparkSession, source: Source) -> DataFrame:
    """Join fees to their cards and account owners, with one row per fee and linked account."""
    bank = Bank.open(spark, source)
    fees = bank.fees(
        "card_id",
        "fee_type",
        "base_amount",
        "total_amount",
        "created_at",
        "due_on",
        "status",
    )
    joined = fees.join(get_card_owners(bank, "card_number"), "card_id")
    return joined.select(
        *fees.columns, "card_number", "account_id", "customer_id", "full_name"
    )


def latest_fees(spark: SparkSession, source: Source, *, k: int = 5) -> DataFrame:
    """Return the latest ``k`` rows of ``cards_with_fees``."""
    dated_fees = cards_with_fees(spark, source).filter(isnotnull("created_at"))
    return top_k(dated_fees, k, *newest_first("created_at"), "fee_id", "account_id")


def fees_without_interest_band(spark: SparkSession, source: Source) -> DataFrame:
    """Return fees with a missing or unknown interest band, which cannot be repriced on a balance change."""
    bank = Bank.open(spark, source)
    return (
        bank.table("fees")
        .join(bank.codes("band"), "band_code", "anti")
        .join(bank.customers("full_name"), "customer_id", "left")
        .select("fee_id", "customer_id", "full_name", "band_code", "total_amount")
    )


def discounted_fee_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Reprice percentage-discounted fees at the current rate; ``drift`` is the stored total minus that price."""
    bank = Bank.open(spark, source)
    price = apply_discount("base_amount", "rate")
    return (
        bank.table("fees")
        .join(bank.codes("discount", "rate").dropna(), "discount_code")
        .select(
            "fee_id",
            "discount_code",
            "rate",
            "base_amount",
            *alias_columns(
                discounted_amount=price, drift=(col("total_amount") - price).cast(MONEY)
            ),
        )
    )


def fee_price_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return each fee's pricing details: card, cardholder, product rate, discount and band interest.

    ``band_interest`` is the band rate times the card's account balance, or null if the account is not active.
    """
    bank = Bank.open(spark, source)
    cards = (
        bank.cards("card_number", "customer_id", "account_id", "card_type")
        .join(bank.codes("card_type", product_rate="rate"), "card_type", "left")
        .join(bank.accounts("balance", where=status_is("active")), "account_id", "left")
        .join(bank.customers("full_name"), "customer_id", "left")
    )
    return (
        bank.fees("card_id", "base_amount", "total_amount", "band_code")
        .join(bank.codes("band", band_rate="rate"), "band_code", "left")
        .join(cards, "card_id")
        .select(
            "fee_id",
            "card_number",
            "customer_id",
            "full_name",
            "base_amount",
            "total_amount",
            "product_rate",
            (col("base_amount") - col("total_amount"))
            .cast(MONEY)
            .alias("discount_amount"),
            round_to_cents(col("balance") * col("band_rate")).alias("band_interest"),
        )
    )


def fee_collection_status(
    spark: SparkSession, source: Source, *, as_of: date = BUSINESS_DATE, months: int = 3
) -> DataFrame:
    """Return paid and credited totals per fee, flagging pending fees that are past due.

    Among past-due fees, ``recently_due`` flags those due within the last ``months`` months and
    ``untouched`` flags those with no payments.
    """
    bank = Bank.open(spark, source)
    paid_totals = (
        bank.payments("fee_id", "amount")
        .groupBy("fee_id")
        .agg(total("amount").alias("paid_total"))
    )
    credited_totals = (
        bank.table("fee_bills")
        .groupBy("fee_id")
        .agg(total("amount_paid").alias("credited_total"))
    )
    is_past_due = is_true(status_is("pending")) & (col("due_on") < as_of)
    return left_join_all(
        bank.table("fees"), "fee_id", paid_totals, credited_totals
    ).select(
        "fee_id",
        "card_id",
        "customer_id",
        "status",
        "total_amount",
        *coalesce_totals("paid_total"),
        "credited_total",
        is_past_due.alias("past_due"),
        (is_past_due & (col("due_on") >= add_months(as_of, -months))).alias(
            "recently_due"
        ),
        (is_past_due & isnull("paid_total")).alias("untouched"),
    )


def fee_revenue_by_card_type(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2023, 6, 22),
    last_day: date = date(2025, 12, 31),
    year: int = BUSINESS_DATE.year,
) -> DataFrame:
    """Aggregate fee revenue, maximum fees, mean fee on active cards and discounts by card type.

    ``period_total`` covers fees created from ``first_day`` to ``last_day``; ``paid_count`` and
    ``discount_granted`` cover paid fees due in ``year``.
    """
    bank = Bank.open(spark, source)
    is_paid_and_due_in_year = status_is("paid") & in_year("due_on", year)
    card_totals = (
        bank.table("fees")
        .groupBy("card_id")
        .agg(
            count("*").alias("fees"),
            total("total_amount").alias("charged"),
            total("total_amount", in_period("created_at", first_day, last_day)).alias(
                "charged_in_period"
            ),
            F.max("base_amount").alias("max_base"),
            F.max("total_amount").alias("max_total"),
            count_if(is_paid_and_due_in_year).alias("paid_count"),
            total(
                col("base_amount") - col("total_amount"), is_paid_and_due_in_year
            ).alias("granted"),
        )
    )
    is_active = status_is("active")
    active_fee_count = F.sum(when(is_active, col("fees")).otherwise(0))
    return (
        card_totals.join(bank.cards("card_type", "status"), "card_id")
        .groupBy("card_type")
        .agg(
            total("charged").alias("fee_total"),
            sum_or_zero("charged_in_period").alias("period_total"),
            F.max("max_base").alias("max_base"),
            F.max("max_total").alias("max_total"),
            active_fee_count.alias("active_fees"),
            count_if(is_active).alias("active_cards"),
            try_divide(
                total("charged", is_active).cast("double"), active_fee_count
            ).alias("active_mean_fee"),
            *sums("paid_count"),
            sum_or_zero("granted").alias("discount_granted"),
        )
        .join(bank.codes("card_type"), "card_type")
    )


def fee_totals_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate fees created, due and billed by month.

    ``same_month_total`` sums ``created_total`` for the same calendar month across years to show seasonality.
    """
    bank = Bank.open(spark, source)
    fees = bank.table("fees")
    is_paid = status_is("paid")
    created_totals = (
        fees.filter(isnotnull("created_at"))
        .groupBy(truncate_to_month("created_at").alias("month_start"))
        .agg(
            count("*").alias("created_count"),
            count_if(is_paid).alias("created_paid_count"),
            total("total_amount").alias("created_total"),
        )
    )
    due_totals = fees.groupBy(truncate_to_month("due_on").alias("month_start")).agg(
        total("total_amount").alias("due_total"),
        total("total_amount", is_paid).alias("due_paid_total"),
    )
    billed_totals = (
        bank.table("fee_bills")
        .groupBy(truncate_to_month("cutoff_on").alias("month_start"))
        .agg(total("billed_amount").alias("billed_total"))
    )
    calendar_month_window = Window.partitionBy(month("month_start"))
    return (
        created_totals.join(due_totals, "month_start", "full")
        .join(billed_totals, "month_start", "full")
        .select(
            "month_start",
            *coalesce_counts("created_count", "created_paid_count"),
            "created_total",
            F.sum("created_total")
            .over(calendar_month_window)
            .cast(TOTAL)
            .alias("same_month_total"),
            "due_total",
            "due_paid_total",
            *coalesce_totals("billed_total"),
        )
    )


def overdue_fees_by_branch(spark: SparkSession, source: Source) -> DataFrame:
    """Count overdue fees by card branch and cardholder, with branch subtotals and a home branch flag."""
    bank = Bank.open(spark, source)
    holder_counts = (
        bank.fees("card_id", where=status_is("overdue"))
        .groupBy("card_id")
        .agg(count("*").alias("overdue_fees"))
        .join(bank.cards("branch_code", "customer_id"), "card_id")
        .groupBy("branch_code", "customer_id")
        .agg(*sums("overdue_fees"))
    )
    branch_counts = (
        holder_counts.groupBy("branch_code")
        .agg(F.sum("overdue_fees").alias("branch_overdue_fees"))
        .join(bank.codes("branch", branch_title="title"), "branch_code")
    )
    with_home_branch = holder_counts.join(
        bank.customers(*alias_columns(home="branch_code")), "customer_id", "left"
    )
    return join_aggregate(
        with_home_branch, branch_counts, "branch_code", "inner"
    ).select(
        "branch_code",
        "customer_id",
        "branch_title",
        "overdue_fees",
        "branch_overdue_fees",
        is_true(col("home") == col("branch_code")).alias("home_branch"),
    )


def current_month_billing_detail(
    spark: SparkSession, source: Source, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return bills for the ``as_of`` month, one row per bill and linked account, sorted by card type and number."""
    bank = Bank.open(spark, source)
    bill_columns = ["amount_due", "amount_paid", "status"]
    owners = get_card_owners(bank, "card_number", "card_type", "brand", "card_level")
    return (
        bank.bills("fee_id", *bill_columns, where=in_month("cutoff_on", as_of))
        .join(bank.fees("card_id"), "fee_id")
        .join(owners, "card_id")
        .join(bank.codes("card_type", type_title="title"), "card_type")
        .select(
            "bill_id",
            "account_id",
            "customer_id",
            "full_name",
            "card_number",
            "type_title",
            "brand",
            "card_level",
            *bill_columns,
        )
        .orderBy("type_title", "card_number", "bill_id", "account_id")
    )
