"""Business rules that reprice fees and bills when their pricing inputs change.

Each rule logs and returns the repriced rows, and never processes the same change twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull

from bankspark.functions.money import round_to_cents
from bankspark.functions.pricing import apply_discount, rate_literal
from bankspark.operators.joins import join_aggregate
from bankspark.operators.ranking import latest_per_group
from bankspark.plans.balances import compute_balance_based_fees
from bankspark.plans.rules.changes import has_changed, get_latest_changes
from bankspark.sources.run import Run
from bankspark.sources.scratch import materialize

# Fraction of a fee's new base amount used as each bill's billed amount after the base changes.
BILLED_SHARE = "0.01"


def reprice_fees_on_balance_change(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reprice the fees of each account whose balance changed, using its latest balance."""
    run = Run(spark, source, target)
    latest_changes = get_latest_changes(
        run.bank, "account", "account_id", "new_amount", where=has_changed("amount")
    )
    changes = run.record_new("handled_balance_changes", latest_changes, "change_id")
    repriced = compute_balance_based_fees(
        run.bank, changes.withColumnRenamed("new_amount", "new_balance")
    )
    return _merge_totals(run, "balance_repricings", repriced)


def reprice_fees_on_discount_change(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reprice all fees, including paid ones, for cards with an updated discount anywhere in their history.

    If a card has had several discounts, the most recently updated one determines the rate.
    """
    run = Run(spark, source, target)
    latest_changes = get_latest_changes(
        run.bank, "discount", "code", "new_rate", where=isnotnull("new_rate")
    )
    rates = materialize(latest_changes)
    changes = run.not_yet_in("handled_discount_changes", rates, "change_id")
    run.append("handled_discount_changes", changes)

    card_discounts = run.bank.cards(
        explode("discount_periods.discount_code").alias("code")
    )
    latest_card_rates = latest_per_group(
        card_discounts.join(rates, "code"), "card_id", "change_id"
    )
    latest_card_rates = latest_card_rates.join(
        changes.select("change_id"), "change_id", "semi"
    )
    repriced = join_aggregate(
        run.bank.table("fees"), latest_card_rates, "card_id", "inner"
    ).select(
        "fee_id",
        "card_id",
        col("code").alias("discount_code"),
        col("total_amount").alias("old_total"),
        apply_discount("base_amount", "new_rate").alias("new_total"),
    )
    return _merge_totals(run, "discount_repricings", repriced)


def reprice_fees_on_product_change(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reprice all fees for card types whose discount changed, using each card's opening amount."""
    run = Run(spark, source, target)
    latest_changes = get_latest_changes(
        run.bank, "card_type", "code", "new_rate", where=has_changed("rate")
    )
    changes = run.record_new(
        "handled_product_changes",
        latest_changes.withColumnRenamed("code", "card_type"),
        "change_id",
    )
    cards = run.bank.cards("card_type", "opening_amount").join(changes, "card_type")
    repriced = cards.join(run.bank.fees("card_id", "total_amount"), "card_id").select(
        "fee_id",
        "card_type",
        col("total_amount").alias("old_total"),
        apply_discount("opening_amount", "new_rate").alias("new_total"),
    )
    return _merge_totals(run, "product_repricings", repriced)


def rebill_on_base_change(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the billed amount on every bill of a fee whose base changed, leaving the amount due unchanged."""
    run = Run(spark, source, target)
    latest_changes = get_latest_changes(
        run.bank, "fee", "fee_id", "new_amount", where=has_changed("amount")
    )
    changes = run.record_new("handled_base_changes", latest_changes, "change_id")
    bills = changes.join(run.bank.table("fee_bills"), "fee_id").select(
        "bill_id",
        "fee_id",
        col("billed_amount").alias("old_billed"),
        round_to_cents(col("new_amount") * rate_literal(BILLED_SHARE)).alias(
            "new_billed"
        ),
        "amount_due",
    )
    rebilled = run.record("rebillings", bills)
    run.merge("fee_bills", rebilled, "bill_id", billed_amount="new_billed")
    run.commit()
    return rebilled


def _merge_totals(run: Run, log_table: str, repriced: DataFrame) -> DataFrame:
    repriced = run.record(log_table, repriced)
    run.merge("fees", repriced, "fee_id", total_amount="new_total")
    run.commit()
    return repriced
