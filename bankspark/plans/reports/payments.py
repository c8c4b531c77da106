"""Reports on payments. Payments are linked to cards through the fees they pay."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    when,
)

from bankspark.functions.columns import matching_labels, alias_columns, status_is
from bankspark.functions.dates import (
    BUSINESS_DATE,
    add_months,
    truncate_to_day,
    in_period,
    in_year,
    truncate_to_month,
)
from bankspark.functions.money import (
    zero_if_null,
    percent,
    safe_divide,
    total,
    sum_or_zero,
    coalesce_counts,
)
from bankspark.functions.text import normalize_text
from bankspark.model.schemas import TOTAL
from bankspark.operators.joins import left_join_all, union_all
from bankspark.plans.relations import (
    get_card_account_links,
    aggregate_by_card,
    sums,
    with_card_columns,
)
from bankspark.sources.bank import Bank, Source

BREAKDOWNS = {
    "pair": ["pay_method", "status"],
    "per_method": ["pay_method"],
    "per_status": ["status"],
    "overall": [],
}
WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def completed_payments_by_card_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, sum and mean of completed fee payments by card type."""
    bank = Bank.open(spark, source)
    payments = bank.payments("fee_id", "amount", where=status_is("completed"))
    metrics = payments.select(
        "fee_id", *alias_columns(payment_count=lit(1), paid_total="amount")
    )
    return (
        aggregate_by_card(
            bank,
            metrics,
            ["card_type"],
            *sums("payment_count"),
            total("paid_total").alias("paid_total"),
        )
        .join(bank.codes("card_type", type_title="title"), "card_type")
        .select(
            "card_type",
            "type_title",
            "payment_count",
            "paid_total",
            safe_divide("paid_total", "payment_count").alias("mean_payment"),
        )
    )


def delinquency_by_card_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of fee payments that are overdue, by card type."""
    bank = Bank.open(spark, source)
    payments = bank.payments(
        "fee_id", status_is("overdue").cast("int").alias("overdue_count")
    )
    metrics = payments.withColumn("payment_count", lit(1))
    return (
        aggregate_by_card(
            bank, metrics, ["card_type"], *sums("payment_count", "overdue_count")
        )
        .join(bank.codes("card_type"), "card_type")
        .withColumn("overdue_percent", percent("overdue_count", "payment_count"))
    )


def payments_by_method_and_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count and sum payments by method and status, with subtotals and a grand total.

    Methods are trimmed and compared case-insensitively. ``*`` marks a rolled-up dimension.
    """
    totals = (
        Bank.open(spark, source)
        .payments("pay_method", "status", "amount")
        .groupBy("pay_method", "status")
        .agg(count("*").alias("payment_count"), total("amount").alias("paid"))
        .withColumn("pay_method", normalize_text("pay_method"))
    )
    measures = alias_columns(
        payment_count=zero_if_null(F.sum("payment_count")),
        paid_total=sum_or_zero("paid"),
    )
    rollups = [
        totals.groupBy(keys).agg(lit(name).alias("breakdown"), *measures)
        for name, keys in BREAKDOWNS.items()
    ]
    return (
        union_all(rollups)
        .select("breakdown", "pay_method", "status", "payment_count", "paid_total")
        .fillna("*")
    )


def monthly_payment_income(
    spark: SparkSession, source: Source, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Sum completed payments by month, with projected (pending) and realized (completed) income from ``as_of`` on."""
    is_upcoming = col("paid_at") >= as_of
    return (
        Bank.open(spark, source)
        .payments("paid_at", "status", "amount", where=isnotnull("paid_at"))
        .groupBy(truncate_to_month("paid_at").alias("month_start"))
        .agg(
            sum_or_zero("amount", status_is("completed")).alias("completed_total"),
            sum_or_zero("amount", is_upcoming & status_is("pending")).alias(
                "projected"
            ),
            sum_or_zero("amount", is_upcoming & status_is("completed")).alias(
                "realized"
            ),
        )
    )


def payment_summary_by_card_type(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize fee payments, completed credit payments and account holders for each active card type.

    A credit payment counts once for each card type linked to its account.
    """
    bank = Bank.open(spark, source)
    metrics = bank.payments("fee_id", "amount", "paid_at").select(
        "fee_id",
        *alias_columns(
            fee_payments=lit(1),
            fee_paid="amount",
            first_paid_at="paid_at",
            last_paid_at="paid_at",
        ),
    )
    fee_payment_totals = aggregate_by_card(
        bank,
        metrics,
        ["card_type"],
        *sums("fee_payments", "fee_paid"),
        F.min("first_paid_at").alias("first_paid_at"),
        F.max("last_paid_at").alias("last_paid_at"),
    )
    credit_per_account = (
        bank.payments(
            "account_id",
            "amount",
            where=status_is("completed") & (col("payment_type") == "credit"),
        )
        .groupBy("account_id")
        .agg(count("*").alias("credit_payments"), total("amount").alias("credit_paid"))
    )
    credit_payment_totals = (
        get_card_account_links(bank, "card_type")
        .select("account_id", "card_type")
        .distinct()
        .join(bank.accounts("customer_id"), "account_id")
        .join(credit_per_account, "account_id", "left")
        .groupBy("card_type")
        .agg(
            *sums("credit_payments", "credit_paid"),
            count_distinct("customer_id").alias("holders"),
        )
    )
    active_card_types = bank.lookups("card_type", "active").filter("active")
    return left_join_all(
        active_card_types, "card_type", fee_payment_totals, credit_payment_totals
    ).select(
        "card_type",
        *coalesce_counts("fee_payments", "credit_payments"),
        (zero_if_null("fee_payments") + zero_if_null("credit_payments")).alias(
            "all_payments"
        ),
        (zero_if_null("fee_paid") + zero_if_null("credit_paid"))
        .cast(TOTAL)
        .alias("paid_total"),
        *coalesce_counts("holders"),
        "first_paid_at",
        "last_paid_at",
    )


def payments_by_branch_and_currency(spark: SparkSession, source: Source) -> DataFrame:
    """Sum fee payments by card branch and currency, without currency conversion; unknown values become ``none``."""
    bank = Bank.open(spark, source)
    branch = when(isnotnull("branch_title"), col("branch_code")).otherwise("none")
    currency = coalesce("currency", lit("none"))
    totals = (
        aggregate_by_card(
            bank,
            bank.payments("fee_id", "amount"),
            ["branch_code", "currency"],
            *sums("amount"),
        )
        .join(bank.codes("branch", branch_title="title"), "branch_code", "left")
        .groupBy(*alias_columns(branch_code=branch, currency=currency), "branch_title")
        .agg(total("amount").alias("paid_total"))
    )
    return totals.withColumns(
        {
            "branch_total": F.sum("paid_total")
            .over(Window.partitionBy("branch_code"))
            .cast(TOTAL),
            "currency_total": F.sum("paid_total")
            .over(Window.partitionBy("currency"))
            .cast(TOTAL),
        }
    )


def payments_by_customer_branch_method(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 12, 31)
) -> DataFrame:
    """Aggregate a period's fee payments by cardholder, recording employee's branch and method, largest total first."""
    bank = Bank.open(spark, source)
    in_range = in_period("paid_at", first_day, last_day)
    payments = (
        bank.payments("fee_id", "employee_code", "pay_method", "amount", where=in_range)
        .join(bank.codes("employee", "branch_code"), "employee_code")
        .withColumn("pay_method", normalize_text("pay_method"))
    )
    group_keys = ["customer_id", "branch_code", "pay_method"]
    return (
        with_card_columns(bank, payments, "customer_id")
        .groupBy(group_keys)
        .agg(count("*").alias("payment_count"), total("amount").alias("paid_total"))
        .join(bank.customers("full_name"), "customer_id")
        .join(bank.codes("branch", branch_title="title"), "branch_code")
        .select(*group_keys, "full_name", "branch_title", "payment_count", "paid_total")
        .orderBy(desc("paid_total"), *group_keys)
    )


def customer_payment_breakdowns(
    spark: SparkSession, source: Source, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Sum each customer's payments along four dimensions in a single scan of the payments.

    ``pay_method`` covers all time. Relative to ``as_of``, ``quarter`` covers the current year,
    ``fee_status`` everything from three months earlier onward, and ``card_type`` the previous year.
    """
    bank = Bank.open(spark, source)
    quarter = concat(lit("Q"), F.quarter(truncate_to_day("paid_at")))
    dimensions = {
        "pay_method": normalize_text("pay_method"),
        "quarter": when(in_year("paid_at", as_of.year), quarter),
        "fee_status": when(col("paid_at") >= add_months(as_of, -3), col("status")),
        "card_type": when(in_year("paid_at", as_of.year - 1), col("card_type")),
    }
    fees = bank.fees("card_id", "status").join(
        bank.cards("card_type"), "card_id", "left"
    )
    return (
        bank.payments("customer_id", "fee_id", "pay_method", "paid_at", "amount")
        .join(fees, "fee_id", "left")
        .unpivot(
            ["customer_id", "amount"],
            alias_columns(**dimensions),
            "breakdown",
            "bucket",
        )
        .filter(isnotnull("bucket"))
        .groupBy("customer_id", "breakdown", "bucket")
        .agg(total("amount").alias("paid_total"))
    )


def payment_review_lists(
    spark: SparkSession, source: Source, *, as_of: date = BUSINESS_DATE, months: int = 3
) -> DataFrame:
    """Flag weekend payments and recent pending payments for manual review, one row per payment and list."""
    bank = Bank.open(spark, source)
    weekday = F.weekday(truncate_to_day("paid_at"))
    is_weekend = weekday >= WEEKDAYS.index("Saturday")
    is_recent_pending = status_is("pending") & (
        col("paid_at") >= add_months(as_of, -months)
    )
    return (
        bank.payments(
            "customer_id",
            "amount",
            "paid_at",
            "status",
            where=is_weekend | is_recent_pending,
        )
        .join(bank.customers("full_name"), "customer_id")
        .select(
            explode(
                matching_labels(weekend=is_weekend, recent_pending=is_recent_pending)
            ).alias("list_name"),
            "payment_id",
            "customer_id",
            "full_name",
            "amount",
            "paid_at",
            lit(WEEKDAYS)[weekday].alias("day_name"),
        )
    )
