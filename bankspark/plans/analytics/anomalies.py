"""Anomaly scoring of card movements against each card's usage profile."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    hour,
    lit,
    log,
    log1p,
    signum,
    when,
)

from bankspark.functions.columns import first_matching_label, alias_columns
from bankspark.functions.dates import truncate_to_day
from bankspark.functions.money import zero_if_null
from bankspark.operators.joins import join_aggregate
from bankspark.plans.relations import sums
from bankspark.sources.bank import Bank, Source
from bankspark.sources.scratch import materialize

# Each card's profile uses its card type's profile as a prior, weighted as this many movements.
PRIOR_MOVEMENTS = 5.0

# Variance floor that prevents infinite scores for cards whose amounts are otherwise constant.
MIN_LOG_VARIANCE = 0.01

HOURS_PER_TIME_BUCKET = 6
CARD_PROFILE_KEYS = ["card_id", "kind", "shift"]
PEER_PROFILE_KEYS = ["card_type", "kind", "shift"]


def unusual_movement_scores(
    spark: SparkSession, source: Source, *, threshold: int = 12
) -> DataFrame:
    """Score each movement against its card's profile, in nats. Higher scores are more anomalous.

    The ``score`` is the sum of three components, and ``main_reason`` names the largest:

    - ``amount_surprise``: deviation from the card's other amounts of that kind, on a log scale;
    - ``timing_surprise``: how rarely the card makes that kind of movement in that six-hour time bucket;
    - ``burst_surprise``: the day's movement count relative to the card's average active day.

    Baselines are leave-one-out, so an outlier cannot distort the baseline it is scored against.
    A movement is flagged ``unusual`` if its score is at least ``threshold``.
    """
    bank = Bank.open(spark, source)
    amount = col("amount").cast("double")
    movements_df = materialize(
        bank.movements("card_id", "kind", "amount", "ts")
    ).withColumns(
        {
            "log_amount": signum(amount) * log1p(F.abs(amount)),
            "shift": floor(hour("ts") / HOURS_PER_TIME_BUCKET),
            "day": truncate_to_day("ts"),
        }
    )
    scored_df = join_aggregate(
        movements_df, _build_card_profiles(bank, movements_df), CARD_PROFILE_KEYS
    )
    scored_df = join_aggregate(
        scored_df, _score_burst_days(movements_df), ["card_id", "day"]
    )
    scored_df = scored_df.withColumns(
        {
            "amount_surprise": _amount_anomaly_score(),
            "burst_surprise": zero_if_null("burst_surprise"),
        }
    )

    scores = amount_score, _, burst_score = [
        col(f"{component}_surprise") for component in ("amount", "timing", "burst")
    ]
    max_score = greatest(*scores)
    return scored_df.select(
        "movement_id",
        "card_id",
        "kind",
        "amount",
        "ts",
        *scores,
        sum(scores).alias("score"),
        (sum(scores) >= threshold).alias("unusual"),
        first_matching_label(
            amount=amount_score == max_score,
            burst=burst_score == max_score,
            otherwise="timing",
        ).alias("main_reason"),
    )


def _build_card_profiles(bank: Bank, movements_df: DataFrame) -> DataFrame:
    """Compute the timing score per card, kind and time bucket, with the log-amount moments per card and kind."""
    log_amount = col("log_amount")
    stats_df = movements_df.groupBy(CARD_PROFILE_KEYS).agg(
        *alias_columns(
            n=F.count("*"), total=F.sum(log_amount), squares=F.sum(log_amount**2)
        )
    )
    stats_df = materialize(
        stats_df.join(bank.cards("card_type"), "card_id", "left").fillna(
            "", "card_type"
        )
    )

    def sum_by_kind(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("card_id", "kind"))

    smoothed_count = col("n") - 1 + PRIOR_MOVEMENTS * col("peer_frequency")
    smoothed_total = (
        F.sum("n").over(Window.partitionBy("card_id")) - 1 + PRIOR_MOVEMENTS
    )
    return (
        stats_df.join(materialize(_build_peer_profiles(stats_df)), PEER_PROFILE_KEYS)
        .withColumn(
            "timing_surprise", greatest(log(smoothed_total / smoothed_count), lit(0.0))
        )
        .select(
            *CARD_PROFILE_KEYS,
            "timing_surprise",
            (sum_by_kind("n") + PRIOR_MOVEMENTS).alias("weight"),
            (sum_by_kind("total") + PRIOR_MOVEMENTS * col("peer_mean")).alias("total"),
            (sum_by_kind("squares") + PRIOR_MOVEMENTS * col("peer_mean_square")).alias(
                "squares"
            ),
        )
    )


def _build_peer_profiles(stats_df: DataFrame) -> DataFrame:
    """Aggregate per-card statistics into a baseline profile for each card type."""

    def sum_by_kind(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("card_type", "kind"))

    return (
        stats_df.groupBy(PEER_PROFILE_KEYS)
        .agg(*sums("n", "total", "squares"))
        .select(
            *PEER_PROFILE_KEYS,
            (col("n") / F.sum("n").over(Window.partitionBy("card_type"))).alias(
                "peer_frequency"
            ),
            (sum_by_kind("total") / sum_by_kind("n")).alias("peer_mean"),
            (sum_by_kind("squares") / sum_by_kind("n")).alias("peer_mean_square"),
        )
    )


def _amount_anomaly_score() -> Column:
    """Return half the squared z-score, excluding the movement itself from the card's moments."""
    log_amount = col("log_amount")
    weight = col("weight") - 1
    mean = (col("total") - log_amount) / weight
    variance = greatest(
        (col("squares") - log_amount**2) / weight - mean**2, lit(MIN_LOG_VARIANCE)
    )
    return (log_amount - mean) ** 2 / (2 * variance)


def _score_burst_days(movements_df: DataFrame) -> DataFrame:
    """Return the Poisson log-likelihood ratio for each day with more movements than expected for the card."""
    card_window = Window.partitionBy("card_id")
    count = col("count")
    # Leave-one-out mean, with the excluded day replaced by a day with one movement.
    expected_count = (F.sum(count).over(card_window) - count + 1) / F.count("*").over(
        card_window
    )
    score = when(
        count > expected_count,
        count * log(count / expected_count) - (count - expected_count),
    )
    daily_counts_df = movements_df.groupBy("card_id", "day").count()
    return daily_counts_df.select(
        "card_id", "day", score.alias("burst_surprise")
    ).dropna(subset="burst_surprise")
