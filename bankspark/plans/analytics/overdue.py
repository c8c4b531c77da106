"""Predicting which fees will become overdue."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    when,
)

from bankspark.functions.columns import is_true, status_is
from bankspark.functions.money import zero_if_null
from bankspark.operators.joins import join_aggregate
from bankspark.sources.bank import Bank, Source
from bankspark.sources.scratch import materialize

# Smoothing pseudo-count: shrinks the overdue rate of a short history toward the bank-wide base rate.
PRIOR_FEES = 2.0
REGULARIZATION = 0.01
ONE_OFF_FEE_TYPES = ("product", "service", "reissue")


def fee_overdue_model(
    spark: SparkSession, source: Source, *, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict the overdue probability of each fee due on or after ``cutoff``.

    Trains a logistic regression on the paid and overdue fees due before ``cutoff``. To avoid data
    leakage, the features exclude the status of scored fees, the current state of cards, and
    payments made on or after ``cutoff``.
    """
    bank = Bank.open(spark, source)
    label = when(
        (col("due_on") < cutoff) & status_is("paid", "overdue"),
        status_is("overdue").cast("int"),
    )
    fees = bank.fees(
        "card_id",
        "customer_id",
        "fee_type",
        "total_amount",
        "due_on",
        label.alias("label"),
    )
    is_scored = col("due_on") >= cutoff

    labeled_count, overdue_count = fees.agg(
        count("label"), zero_if_null(F.sum("label"))
    ).first()
    base_rate = (overdue_count + 1) / (labeled_count + 2)
    if overdue_count in (0, labeled_count):
        return fees.filter(is_scored).select(
            "fee_id", lit(base_rate).alias("overdue_probability")
        )

    fees_with_history = _with_history_counts(
        bank, fees.filter(is_scored | isnotnull("label")), cutoff
    )
    features = materialize(_build_features(fees_with_history, base_rate))
    feature_columns = features.drop("fee_id", "label").columns
    assembled = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(features)
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-5).fit(
        assembled.filter(isnotnull("label"))
    )
    predictions = model.transform(assembled.filter(isnull("label")))
    return predictions.select(
        "fee_id", vector_to_array(col("probability"))[1].alias("overdue_probability")
    )


def _with_history_counts(bank: Bank, fees: DataFrame, cutoff: date) -> DataFrame:
    """Add counts of labeled fees, overdue fees, payments and failed payments per fee, customer and card."""
    is_failed = status_is("rejected", "overdue").alias("failed")
    payment_counts = (
        bank.payments("fee_id", is_failed, where=col("paid_at") < cutoff)
        .groupBy("fee_id")
        .agg(count("*").alias("payments"), count_if("failed").alias("failures"))
    )
    metrics = {
        "fees": isnotnull("label").cast("int"),
        "overdue": zero_if_null("label"),
        "payments": zero_if_null("payments"),
        "failures": zero_if_null("failures"),
    }
    fee_metrics = fees.join(payment_counts, "fee_id", "left").withColumns(metrics)

    def aggregate_by(entity: str) -> DataFrame:
        return fee_metrics.groupBy(f"{entity}_id").agg(
            *[F.sum(name).alias(f"{entity}_{name}") for name in metrics]
        )

    card_metrics = aggregate_by("card").join(
        bank.cards("card_level", "category"), "card_id", "left"
    )
    return join_aggregate(
        join_aggregate(fee_metrics, aggregate_by("customer"), "customer_id"),
        card_metrics,
        "card_id",
    )


def _build_features(fees: DataFrame, base_rate: float) -> DataFrame:
    """Build the model features, using leave-one-out customer and card aggregates to avoid target leakage."""

    def leave_one_out(entity: str, metric: str) -> Column:
        return col(f"{entity}_{metric}") - col(metric)

    def overdue_log_odds(entity: str) -> Column:
        smoothed_rate = (leave_one_out(entity, "overdue") + PRIOR_FEES * base_rate) / (
            leave_one_out(entity, "fees") + PRIOR_FEES
        )
        return log(smoothed_rate / (1 - smoothed_rate))

    features = {
        "customer_odds": overdue_log_odds("customer"),
        "card_odds": overdue_log_odds("card"),
        "failed_payments": leave_one_out("customer", "failures")
        / (leave_one_out("customer", "payments") + PRIOR_FEES),
        "size": log1p(F.abs("total_amount")),
        "basic_card": is_true(col("card_level") <= 1),
        "credit_card": is_true(col("category") == "credit"),
        **{fee_type: col("fee_type") == fee_type for fee_type in ONE_OFF_FEE_TYPES},
    }
    return fees.select(
        "fee_id",
        "label",
        *[value.cast("double").alias(name) for name, value in features.items()],
    )
