"""Forecasting fee income."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    months_between,
    sequence,
    try_divide,
    when,
)

from bankspark.functions.columns import alias_columns, status_is
from bankspark.functions.dates import BUSINESS_DATE, truncate_to_month
from bankspark.functions.money import zero_if_null, round_to_cents, total
from bankspark.model.schemas import TOTAL
from bankspark.plans.relations import with_card_columns
from bankspark.sources.bank import Bank, Source
from bankspark.sources.scratch import materialize

# Half-life of the exponential decay used to weight historical months.
HALF_LIFE_MONTHS = 6

SERIES_KEYS = ["branch_code", "card_type"]


def fee_income_forecast(
    spark: SparkSession, source: Source, *, as_of: date = BUSINESS_DATE, months: int = 3
) -> DataFrame:
    """Forecast fee income per branch and card type for the months after the last complete month.

    Income is the sum of completed fee payments. Branch-level series are too noisy to show a trend, so a
    linear trend is fitted per card type and allocated to branches by their recency-weighted shares.
    ``scheduled`` sums the pending and completed payments already dated in a month, and ``beyond_scheduled``
    is the remainder of the forecast. Cards without a branch are grouped under ``none``.
    """
    bank = Bank.open(spark, source)
    first_month = (as_of + timedelta(1)).replace(day=1)
    income = materialize(_aggregate_monthly_income(bank, first_month))
    history = income.filter(col("month") < 0).withColumn(
        "income", col("income").cast("double")
    )

    trend = greatest(col("level") + col("slope") * col("month"), lit(0.0))
    projected = (
        _compute_branch_shares(history)
        .join(_fit_trends(history), "card_type")
        .withColumn("month", explode(lit(list(range(months)))))
        .select(
            *SERIES_KEYS,
            "month",
            round_to_cents(trend * col("share"), TOTAL).alias("forecast"),
        )
    )
    forecast = zero_if_null("forecast")
    scheduled = zero_if_null("income")
    return projected.join(
        income.filter(col("month").between(0, months - 1)),
        [*SERIES_KEYS, "month"],
        "full",
    ).select(
        *SERIES_KEYS,
        add_months(lit(first_month), "month").alias("month_start"),
        *alias_columns(forecast=forecast, scheduled=scheduled),
        greatest(forecast - scheduled, lit(0)).cast(TOTAL).alias("beyond_scheduled"),
    )


def _aggregate_monthly_income(bank: Bank, first_month: date) -> DataFrame:
    """Sum ``income`` per series and ``month``, where ``month`` is the offset from ``first_month``."""
    is_income = status_is("completed") | (
        status_is("pending") & (col("paid_at") >= first_month)
    )
    month_offset = (
        months_between(truncate_to_month("paid_at"), lit(first_month))
        .cast("int")
        .alias("month")
    )
    payments = bank.payments(
        "fee_id", "amount", month_offset, where=is_income & isnotnull("paid_at")
    )
    return (
        with_card_columns(bank, payments, *SERIES_KEYS)
        .fillna("none", "branch_code")
        .groupBy(*SERIES_KEYS, "month")
        .agg(total("amount").alias("income"))
    )


def _recency_weight() -> Column:
    return F.pow(2.0, col("month") / HALF_LIFE_MONTHS)


def _compute_branch_shares(history: DataFrame) -> DataFrame:
    weighted_income = history.groupBy(SERIES_KEYS).agg(
        greatest(F.sum(_recency_weight() * col("income")), lit(0.0)).alias("recent")
    )
    return weighted_income.withColumn(
        "share",
        try_divide("recent", F.sum("recent").over(Window.partitionBy("card_type"))),
    )


def _fit_trends(history: DataFrame) -> DataFrame:
    """Fit a weighted least squares trend per card type, zero-filling missing months after its first observation."""
    calendar = history.groupBy("card_type").agg(
        explode(sequence(F.min("month"), lit(-1))).alias("month")
    )
    totals = history.groupBy("card_type", "month").agg(F.sum("income").alias("income"))
    x = col("month").cast("double")
    y = zero_if_null("income")

    def weighted_mean(value: Column) -> Column:
        return F.sum(_recency_weight() * value) / F.sum(_recency_weight())

    slope = when(
        count("*") > 1,
        (weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y))
        / (weighted_mean(x * x) - weighted_mean(x) ** 2),
    ).otherwise(0.0)
    filled = calendar.join(totals, ["card_type", "month"], "left")
    return filled.groupBy("card_type").agg(
        *alias_columns(slope=slope, level=weighted_mean(y) - slope * weighted_mean(x))
    )
