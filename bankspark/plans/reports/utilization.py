"""Credit utilization: each credit card's installment debt over time, relative to its credit limit.

Debt changes only on purchase and receipt dates, so installments are converted to deltas and
pre-aggregated by card and day before sorting. This limits skew: each card has at most one row per
day in the period, and days without a change are never materialized.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    months_between,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from bankspark.functions.columns import alias_columns
from bankspark.functions.dates import (
    BUSINESS_DATE,
    add_months,
    truncate_to_day,
    truncate_to_month,
    month_range,
)
from bankspark.functions.folds import running_fold
from bankspark.functions.money import zero_if_null, safe_divide
from bankspark.model.schemas import TOTAL
from bankspark.sources.bank import Bank, Source


def card_credit_utilization(
    spark: SparkSession,
    source: Source,
    *,
    first_month: date = date(2023, 7, 1),
    last_month: date = BUSINESS_DATE
) -> DataFrame:
    """Compute monthly closing, peak and average installment debt and credit utilization per credit card.

    Regardless of status, an installment is outstanding from its purchase date, net of receipts to
    date and floored at 0. A month is included if the card had debt on at least one day.
    ``days_over_limit`` is null if the limit is null; ``utilization`` is null unless the limit is positive.
    """
    bank = Bank.open(spark, source)
    months = month_range(first_month, last_month)
    first_day = months[0]
    last_day = add_months(months[-1], 1) - timedelta(1)
    cards = bank.cards("credit_limit", where=col("category") == "credit")
    intervals = _build_debt_intervals(
        _get_daily_debt_changes(bank, first_day, last_day).join(cards, "card_id"),
        last_day,
    )

    debt = col("debt")
    days = col("days")
    limit = col("credit_limit")
    days_in_month = dayofmonth(F.last_day("month_start"))
    # Zero-debt intervals are filtered out but still exceed a negative limit, so count the whole month.
    days_over_limit = when(limit < 0, days_in_month).when(
        limit >= 0, zero_if_null(F.sum(when(debt > limit, days)))
    )
    measures = alias_columns(
        closing_debt=zero_if_null(F.max(when(col("closes_month"), debt))).cast(TOTAL),
        peak_debt=F.max(debt),
        average_debt=safe_divide(
            F.sum(debt * days).cast("decimal(30,2)"), days_in_month, TOTAL
        ),
        days_over_limit=days_over_limit.cast("int"),
    )
    utilization = when(
        limit > 0, col("closing_debt").cast("double") / limit.cast("double")
    )
    monthly_debt = intervals.groupBy("card_id", "month_start", "credit_limit").agg(
        *measures
    )
    return monthly_debt.withColumn("utilization", utilization).drop("credit_limit")


def _get_daily_debt_changes(bank: Bank, first_day: date, last_day: date) -> DataFrame:
    """Return daily debt deltas as ``card_id, day, change``, assigning pre-period changes to ``first_day``."""
    entries = arrays_zip(
        *alias_columns(amount="installments.amount", receipts="installments.receipts")
    ).alias("entries")
    purchase_filter = (size("installments.amount") > 0) & (
        col("ts") < last_day + timedelta(1)
    )
    purchases = bank.rows_by_key(
        "card_movements",
        "card_id",
        truncate_to_day("ts").alias("bought_on"),
        entries,
        where=purchase_filter,
    )
    installments = purchases.select("card_id", "bought_on", inline("entries"))
    installments = installments.withColumn("receipts", sort_array("receipts"))
    changes = installments.select(
        "card_id", "bought_on", inline(_installment_debt_changes())
    )
    day = greatest("bought_on", "paid_on", lit(first_day)).alias("day")
    return (
        changes.filter(day <= last_day)
        .groupBy("card_id", day)
        .agg(F.sum("change").alias("change"))
    )


def _installment_debt_changes() -> Column:
    """Build ``paid_on, change`` structs for an installment's opening balance (null ``paid_on``) and each receipt."""

    def subtract_payment(balance: Column, payment: Column) -> Column:
        return (balance - payment).cast(TOTAL)

    def compute_changes(balances: Column) -> Column:
        def get_debt(i: Column) -> Column:
            return greatest(get(balances, i), lit(0))

        def build_change(_: Column, i: Column) -> Column:
            return struct(
                *alias_columns(
                    paid_on=get("receipts", i - 1)["paid_on"],
                    change=get_debt(i) - get_debt(i - 1),
                )
            )

        return transform(balances, build_change)

    amount = col("amount").cast(TOTAL)
    running_balances = when(
        size("receipts") > 0, running_fold("receipts.amount", amount, subtract_payment)
    ).otherwise(array(amount))
    return transform(array(running_balances), compute_changes)[0]


def _build_debt_intervals(changes: DataFrame, last_day: date) -> DataFrame:
    """Build intervals of constant positive ``debt`` per card, split by month, with their length in ``days``."""
    card_window = Window.partitionBy("card_id").orderBy("day")
    end_date = coalesce(date_sub(lead("day").over(card_window), 1), lit(last_day))
    balances = changes.withColumns(
        {"debt": F.sum("change").over(card_window).cast(TOTAL), "until": end_date}
    ).filter("debt > 0")
    month_offsets = sequence(
        lit(0),
        months_between(truncate_to_month("until"), truncate_to_month("day")).cast(
            "int"
        ),
    )
    intervals = balances.withColumn("months", explode(month_offsets))
    intervals = intervals.withColumn(
        "month_start", F.add_months(truncate_to_month("day"), col("months"))
    )
    month_end = F.last_day("month_start")
    days = datediff(least("until", month_end), greatest("day", "month_start")) + 1
    return intervals.withColumns(
        {"days": days, "closes_month": col("until") >= month_end}
    )
