"""Reports on customers. Each fact table is aggregated before joining to avoid join fan-out."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    struct,
    when,
)

from bankspark.functions.columns import (
    is_true,
    map_lookup,
    alias_columns,
    nullify_unless,
    status_is,
)
from bankspark.functions.dates import BUSINESS_DATE, add_months
from bankspark.functions.money import (
    zero_if_null,
    safe_divide,
    round_to_cents,
    total,
    coalesce_counts,
    coalesce_totals,
)
from bankspark.functions.pricing import rate_literal
from bankspark.model.schemas import TOTAL
from bankspark.operators.joins import left_join_all, union_all
from bankspark.operators.ordered import OrderedGroups
from bankspark.operators.ranking import top_k_per_group
from bankspark.plans.relations import get_card_account_links, sums, sum_by_customer
from bankspark.sources.bank import Bank, Source
from bankspark.sources.scratch import materialize

LEADERBOARD_SIZES = {
    "fees": 10,
    "payments": 10,
    "rejections": 3,
    "active_cards": 5,
    "newest": 3,
    "opening_amount": 5,
}


def customer_financial_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each customer's balance, pending payments, fees, and fee revenue per payment."""
    bank = Bank.open(spark, source)
    balances = (
        bank.table("accounts")
        .groupBy("customer_id")
        .agg(total("balance").alias("balance"))
    )
    fee_stats = (
        bank.table("fees")
        .groupBy("customer_id")
        .agg(count("*").alias("fee_count"), total("total_amount").alias("fee_total"))
    )
    payment_stats = (
        bank.payments(
            "customer_id", when(status_is("pending"), col("amount")).alias("pending")
        )
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                payment_count=count("*"),
                pending_count=count("pending"),
                pending_total=total("pending"),
            )
        )
    )
    return left_join_all(
        bank.customers("full_name"), "customer_id", balances, fee_stats, payment_stats
    ).select(
        "customer_id",
        "full_name",
        *coalesce_totals("balance"),
        *coalesce_counts("pending_count"),
        *coalesce_totals("pending_total"),
        *coalesce_counts("fee_count"),
        *coalesce_totals("fee_total"),
        (col("fee_total").cast("double") / col("fee_count")).alias("mean_fee"),
        safe_divide("fee_total", "payment_count", TOTAL).alias("fee_per_payment"),
    )


def customer_fee_balance(
    spark: SparkSession, source: Source, *, completed_only: bool = False
) -> DataFrame:
    """Compute each cardholder's outstanding maintenance fee balance: total fees minus payments on them.

    Payments of any status are included unless ``completed_only`` is set, and the balance is floored at
    0. A customer whose fees sum to 0 gets the outcome ``no_fees`` and a null balance.
    """
    bank = Bank.open(spark, source)
    payments = bank.payments(
        "fee_id", "amount", where=status_is("completed") if completed_only else None
    )
    paid_per_fee = payments.groupBy("fee_id").agg(total("amount").alias("paid"))
    totals = sum_by_customer(
        bank.cards("customer_id"),
        bank.fees("card_id", "status", "total_amount").join(
            paid_per_fee, "fee_id", "left"
        ),
        pending_total=total("total_amount", status_is("pending")),
        fee_total=total("total_amount"),
        paid_total=total("paid"),
    )
    has_fees = zero_if_null("fee_total") != 0
    balance = greatest(col("fee_total") - zero_if_null("paid_total"), lit(0))
    return left_join_all(bank.customers(), "customer_id", totals).select(
        "customer_id",
        col("pending_total").cast(TOTAL),
        *coalesce_totals("fee_total", "paid_total"),
        when(has_fees, "ok").otherwise("no_fees").alias("outcome"),
        when(has_fees, balance).cast(TOTAL).alias("balance"),
    )


def customer_payment_activity(
    spark: SparkSession, source: Source, *, share: Decimal = Decimal("0.20")
) -> DataFrame:
    """Return each customer's contact details, payment totals and alert count, flagging those with no payments."""
    bank = Bank.open(spark, source)
    payment_stats = (
        bank.payments(
            "customer_id",
            "amount",
            *alias_columns(completed=status_is("completed"), alerts=size("alerts")),
        )
        .groupBy("customer_id")
        .agg(
            total("amount").alias("paid_total"),
            total("amount", col("completed")).alias("completed_total"),
            F.sum("alerts").alias("alert_count"),
        )
    )
    contacts = bank.customers("full_name", "phone", "email")
    return contacts.join(payment_stats, "customer_id", "left").select(
        *contacts.columns,
        isnull("paid_total").alias("never_paid"),
        "paid_total",
        *coalesce_totals("completed_total"),
        round_to_cents(
            zero_if_null("completed_total") * rate_literal(share), TOTAL
        ).alias("completed_share"),
        *coalesce_counts("alert_count"),
    )


def customer_card_holdings(spark: SparkSession, source: Source) -> DataFrame:
    """Count each customer's cards, blocked cards, accounts and accounts without a card."""
    bank = Bank.open(spark, source)
    category = col("category")
    card_stats = (
        bank.table("cards")
        .groupBy("customer_id")
        .agg(
            count("*").alias("card_count"),
            count_if(status_is("blocked")).alias("blocked_cards"),
            (bool_or(category == "credit") & bool_or(category == "debit")).alias(
                "both"
            ),
        )
    )
    account_stats = (
        bank.accounts("customer_id")
        .join(bank.table("cards").groupBy("account_id").count(), "account_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("account_count"),
            count_if(isnull("count")).alias("cardless_accounts"),
        )
    )
    return left_join_all(
        bank.customers("full_name"), "customer_id", card_stats, account_stats
    ).select(
        "customer_id",
        "full_name",
        *coalesce_counts("card_count", "blocked_cards"),
        is_true("both").alias("credit_and_debit"),
        *coalesce_counts("account_count", "cardless_accounts"),
    )


def customer_base_by_type(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = BUSINESS_DATE,
    inactivity_days: int = 90
) -> DataFrame:
    """Count total and inactive customers per customer type, and flag the most common type.

    A customer is inactive if their last payment was more than ``inactivity_days`` days before
    ``as_of``. Customers with no dated payments are not counted as inactive.
    """
    bank = Bank.open(spark, source)
    latest_payments = (
        bank.table("payments")
        .groupBy("customer_id")
        .agg(F.max("paid_at").alias("last_paid_at"))
    )
    type_stats = (
        bank.customers("customer_type")
        .join(latest_payments, "customer_id", "left")
        .groupBy("customer_type")
        .agg(
            count("*").alias("customer_count"),
            count_if(col("last_paid_at") < as_of - timedelta(inactivity_days)).alias(
                "inactive_count"
            ),
        )
    )
    type_counts = bank.table("customers").groupBy("customer_type").count()
    most_common_type = type_counts.agg(
        min_by("customer_type", struct(-col("count"), "customer_type"))
    )
    return type_stats.select(
        "customer_type",
        "customer_count",
        type_counts.agg(F.sum("count")).scalar().alias("all_customers"),
        "inactive_count",
        (col("customer_type") == most_common_type.scalar()).alias("most_common"),
    )


def customer_payment_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank paying customers by completed payment total, without using a global window."""
    bank = Bank.open(spark, source)
    totals = (
        bank.payments("customer_id", "amount", where=status_is("completed"))
        .groupBy("customer_id")
        .agg(total("amount").alias("completed_total"))
    )
    payers = materialize(bank.customers("full_name").join(totals, "customer_id"))
    return (
        OrderedGroups.of(payers, None, -col("completed_total"), "customer_id")
        .with_row_number("place")
        .rows
    )


def leaderboards(
    spark: SparkSession, source: Source, *, k: int | None = None
) -> DataFrame:
    """Return the top customers for each of five measures, and the cards with the largest opening amounts.

    Each leaderboard uses its size from ``LEADERBOARD_SIZES`` unless ``k`` overrides them all.
    """
    bank = Bank.open(spark, source)
    sizes = LEADERBOARD_SIZES if k is None else dict.fromkeys(LEADERBOARD_SIZES, k)
    card_entries = bank.table("cards").select(
        *alias_columns(
            board=lit("opening_amount"), entity_id="card_id", score="opening_amount"
        )
    )
    entries = union_all([_build_leaderboard_entries(bank), card_entries])
    return (
        top_k_per_group(
            entries,
            "board",
            max(sizes.values()),
            desc("score"),
            desc("issued_at"),
            "entity_id",
        )
        .filter(col("place") <= map_lookup(sizes, "board"))
        .select("board", "place", "entity_id", "full_name", "score", "issued_at")
    )


def _build_leaderboard_entries(bank: Bank) -> DataFrame:
    """Build one row per customer and leaderboard with a non-null measure, scanning each table once."""

    def agg_by_customer(df: DataFrame, **measures: Column) -> DataFrame:
        return df.groupBy("customer_id").agg(*alias_columns(**measures))

    def count_or_null(status: str) -> Column:
        return F.sum(when(status_is(status), 1))

    payments = bank.payments("customer_id", "amount", "status")
    customer_stats = left_join_all(
        bank.customers("full_name"),
        "customer_id",
        agg_by_customer(bank.table("fees"), fees=total("total_amount")),
        agg_by_customer(
            payments, payments=total("amount"), rejections=count_or_null("rejected")
        ),
        agg_by_customer(
            bank.table("cards"),
            active_cards=count_or_null("active"),
            issued_at=F.max("issued_at"),
        ),
    )
    score_columns = [
        "fees",
        "payments",
        "rejections",
        "active_cards",
        lit(None).cast(TOTAL).alias("newest"),
    ]
    return (
        customer_stats.withColumnRenamed("customer_id", "entity_id")
        .unpivot(
            ["entity_id", "full_name", "issued_at"], score_columns, "board", "score"
        )
        .withColumns(nullify_unless(col("board") == "newest", "issued_at"))
        .filter(isnotnull("score") | isnotnull("issued_at"))
    )


def customers_with_recent_debt(
    spark: SparkSession, source: Source, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """List customers with open bills from the last three months or overdue fees from the last month.

    Used for debt collection. The owner of each account linked to a card is liable for that card, so
    the same debt can be attributed to two customers.
    """
    bank = Bank.open(spark, source)
    unpaid_amount = col("amount_due") - col("amount_paid")
    is_open = (
        status_is("pending", "overdue")
        & (col("cutoff_on") >= add_months(as_of, -3))
        & (unpaid_amount > 0)
    )
    is_overdue = status_is("overdue") & (col("due_on") >= add_months(as_of, -1))
    open_bills = (
        bank.bills("fee_id", unpaid_amount.alias("unpaid"), where=is_open)
        .join(bank.fees("card_id"), "fee_id")
        .groupBy("card_id")
        .agg(count("*").alias("open_bills"), total("unpaid").alias("open_amount"))
    )
    overdue_fees = (
        bank.fees("card_id", where=is_overdue)
        .groupBy("card_id")
        .agg(count("*").alias("overdue_fees"))
    )
    owners = (
        get_card_account_links(bank)
        .join(bank.accounts("customer_id"), "account_id")
        .drop("account_id")
    )
    return (
        open_bills.join(overdue_fees, "card_id", "full")
        .join(owners, "card_id")
        .distinct()
        .groupBy("customer_id")
        .agg(*sums("open_bills", "open_amount", "overdue_fees"))
        .join(bank.customers("full_name", "email"), "customer_id")
        .select(
            "customer_id",
            "full_name",
            "email",
            *coalesce_counts("open_bills"),
            *coalesce_totals("open_amount"),
            *coalesce_counts("overdue_fees"),
        )
    )
