"""Reports on loans, installment purchases and card interest."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    datediff,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    size,
    when,
    zip_with,
)

from bankspark.functions.columns import status_is
from bankspark.functions.dates import (
    BUSINESS_DATE,
    truncate_to_day,
    in_period,
    in_year,
    truncate_to_month,
)
from bankspark.functions.money import (
    array_sum,
    zero_if_null,
    percent,
    total,
    coalesce_counts,
    coalesce_totals,
)
from bankspark.functions.pricing import risk_level, simple_interest
from bankspark.model.schemas import PERCENT, TOTAL
from bankspark.operators.joins import left_join_all
from bankspark.plans.relations import sums, sum_by_customer
from bankspark.sources.bank import Bank, Source


def customer_risk_level(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each customer's credit risk by the percentage of their loan installments in arrears."""
    bank = Bank.open(spark, source)
    arrears_statuses = F.filter(
        col("installments.status"), lambda status: status == "arrears"
    )
    loan_stats = sum_by_customer(
        bank.accounts("customer_id"),
        bank.table("loans"),
        open_loans=count_if(col("remaining") > 0),
        installment_count=F.sum(size("installments.status")),
        arrears_count=F.sum(size(arrears_statuses)),
    )
    return (
        bank.customers()
        .join(loan_stats, "customer_id", "left")
        .select(
            "customer_id",
            *coalesce_counts("open_loans", "installment_count", "arrears_count"),
            zero_if_null(percent("arrears_count", "installment_count"))
            .cast(PERCENT)
            .alias("arrears_percent"),
        )
        .withColumn("risk_level", risk_level("arrears_percent"))
    )


def accrued_loan_interest(
    spark: SparkSession, source: Source, *, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Compute the simple interest on each loan's principal from disbursement to ``as_of``."""
    age_days = datediff(lit(as_of), truncate_to_day("disbursed_at"))
    loans = Bank.open(spark, source).loans(
        "principal", "rate", age_days.alias("age_days")
    )
    return loans.withColumn(
        "interest", simple_interest("principal", "rate", "age_days")
    )


def pending_credit_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cardholder's pending installment balance, gross and net of receipts."""
    bank = Bank.open(spark, source)
    pending_installments = F.filter(
        "installments", lambda installment: installment["status"] == "pending"
    )
    purchases = bank.movements(
        "card_id",
        array_sum(pending_installments["amount"]).alias("gross"),
        array_sum(flatten(pending_installments["receipts"])["amount"]).alias("paid"),
        where=_has_pending_installment(),
    )
    pending_totals = sum_by_customer(
        bank.cards("customer_id"),
        purchases,
        pending_gross=total("gross"),
        received=total("paid"),
    )
    return (
        bank.customers()
        .join(pending_totals, "customer_id", "left")
        .select("customer_id", *coalesce_totals("pending_gross", "received"))
        .withColumn(
            "pending_net",
            greatest(col("pending_gross") - col("received"), lit(0)).cast(TOTAL),
        )
    )


def installment_payments_by_card_type(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2020, 1, 1),
    last_day: date = date(2026, 1, 1)
) -> DataFrame:
    """Return the count and total of credit installment receipts in the period for every card type."""
    bank = Bank.open(spark, source)
    receipts = F.filter(
        flatten("installments.receipts"),
        lambda receipt: in_period(receipt["paid_on"], first_day, last_day),
    )
    per_card_type = (
        bank.movements(
            "card_id",
            size(receipts).alias("receipt_count"),
            array_sum(receipts["amount"]).alias("received"),
            where=size("installments.receipts") > 0,
        )
        .groupBy("card_id")
        .agg(*sums("receipt_count", "received"))
        .join(bank.cards("card_type"), "card_id")
        .groupBy("card_type")
        .agg(*sums("receipt_count", "received"))
    )
    return (
        bank.lookups("card_type")
        .join(per_card_type, "card_type", "left")
        .select(
            "card_type", *coalesce_counts("receipt_count"), *coalesce_totals("received")
        )
    )


def customer_credit_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Compute credit exposure per customer: unpaid fees, card credit and loan balances, minus deposits."""
    bank = Bank.open(spark, source)
    unpaid_fees = (
        bank.fees("customer_id", "total_amount", where=status_is("pending", "overdue"))
        .groupBy("customer_id")
        .agg(total("total_amount").alias("unpaid_fees"))
    )
    pending_amounts = zip_with(
        "installments.status",
        "installments.amount",
        lambda status, amount: when(status == "pending", amount),
    )
    purchases = bank.movements(
        "card_id",
        array_sum(pending_amounts).alias("owed"),
        where=_has_pending_installment(),
    )
    card_credit = sum_by_customer(
        bank.cards("customer_id"), purchases, card_credit=total("owed")
    )
    open_loans = bank.loans("account_id", "remaining", where=col("remaining") > 0)
    account_totals = (
        bank.accounts("customer_id", "balance")
        .join(
            open_loans.groupBy("account_id").agg(*sums("remaining")),
            "account_id",
            "left",
        )
        .groupBy("customer_id")
        .agg(
            total("remaining").alias("loan_balance"), total("balance").alias("deposits")
        )
    )
    return (
        left_join_all(
            bank.customers(), "customer_id", unpaid_fees, card_credit, account_totals
        )
        .select(
            "customer_id",
            *coalesce_totals("unpaid_fees", "card_credit", "loan_balance", "deposits"),
        )
        .withColumn(
            "exposure",
            expr("unpaid_fees + card_credit + loan_balance - deposits").cast(TOTAL),
        )
    )


def interest_per_customer(
    spark: SparkSession, source: Source, *, year: int = BUSINESS_DATE.year
) -> DataFrame:
    """Return the count and total of card interest charges in ``year`` for each cardholder with at least one."""
    bank = Bank.open(spark, source)
    interest_totals = (
        bank.cards("customer_id", inline("interest_charges"))
        .filter(in_year("charged_on", year))
        .groupBy("customer_id")
        .agg(count("*").alias("charge_count"), total("amount").alias("interest_total"))
    )
    return bank.customers("full_name").join(interest_totals, "customer_id")


def interest_by_card_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return total interest per card type and month, with the card type's all-time mean charge."""
    bank = Bank.open(spark, source)
    monthly_totals = (
        bank.cards("card_type", inline("interest_charges"))
        .groupBy("card_type", truncate_to_month("charged_on").alias("month_start"))
        .agg(total("amount").alias("interest_total"), count("*").alias("charges"))
        .join(bank.codes("card_type"), "card_type", "semi")
    )
    type_window = Window.partitionBy("card_type")
    mean_charge = F.sum("interest_total").over(type_window).cast("double") / F.sum(
        "charges"
    ).over(type_window)
    return monthly_totals.select(
        "card_type", "month_start", "interest_total", mean_charge.alias("mean_charge")
    )


def _has_pending_installment() -> Column:
    return array_contains("installments.status", "pending")
