"""Velocity checks that count each card's withdrawals over a trailing 24-hour window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from bankspark.functions.columns import alias_columns
from bankspark.functions.dates import truncate_to_day
from bankspark.operators.ordered import OrderedGroups

# A card is blocked once it reaches this many withdrawals within 24 hours.
WITHDRAWAL_LIMIT = 7

CARD_DAY_KEYS = ["card_id", "day"]


def with_trailing_24h_counts(withdrawals: DataFrame) -> DataFrame:
    """Add ``trailing_count`` to distinct ``movement_id, card_id, ts`` rows.

    Counts the card's withdrawals from 24 hours before ``ts`` up to ``ts``, both ends inclusive.
    Withdrawals with the same timestamp are counted incrementally, so the last one has the full count.

    A sliding window frame cannot be split across tasks. Instead, each withdrawal emits +1 at its
    timestamp and -1 after 24 hours, which turns the count into a running total.
    """
    entry_event = struct("ts", lit(False).alias("leaves"))
    expiry_event = struct(
        (col("ts") + expr("INTERVAL 24 HOURS")).alias("ts"), lit(True).alias("leaves")
    )
    events_df = withdrawals.select(
        "movement_id", "card_id", inline(array(entry_event, expiry_event))
    )
    groups = OrderedGroups.of(events_df, "card_id", "ts", "leaves", "movement_id")
    running_counts = groups.with_running_total(
        "trailing_count", when(col("leaves"), -1).otherwise(1)
    )
    return running_counts.rows.filter(~col("leaves")).drop("leaves")


def get_adjacent_days(withdrawals: DataFrame) -> DataFrame:
    """Return the distinct ``card_id, day`` pairs that can share a 24-hour window with any of the withdrawals."""
    day = truncate_to_day("ts")
    adjacent_days = explode(sequence(date_sub(day, 1), date_add(day, 1))).alias("day")
    return withdrawals.select("card_id", adjacent_days).distinct()


def burst_days(withdrawals: DataFrame, limit: int) -> DataFrame:
    """Return each ``card_id, day`` on which a trailing count reaches the limit.

    ``blocked_at`` is when the limit is first reached, and ``over_limit`` counts the withdrawals at or
    above it. ``peak_count`` is the day's highest trailing count, and ``day_count`` is its withdrawal count.
    """
    reaches_limit = col("trailing_count") >= limit
    aggregates = alias_columns(
        blocked_at=F.min(when(reaches_limit, col("ts"))),
        peak_count=F.max("trailing_count"),
        day_count=count("*"),
        over_limit=count_if(reaches_limit),
    )
    daily_df = (
        with_trailing_24h_counts(withdrawals)
        .groupBy("card_id", truncate_to_day("ts").alias("day"))
        .agg(*aggregates)
    )
    return daily_df.filter(isnotnull("blocked_at"))


def deduplicate_burst_days(burst_days_df: DataFrame) -> DataFrame:
    """Merge ``burst_days`` results computed on different subsets of withdrawals into one row per card and day.

    Extra withdrawals can only raise the counts and make ``blocked_at`` earlier, so this keeps the most complete result.
    """
    max_counts = (
        F.max(column).alias(column)
        for column in ("peak_count", "day_count", "over_limit")
    )
    return burst_days_df.groupBy(CARD_DAY_KEYS).agg(
        F.min("blocked_at").alias("blocked_at"), *max_counts
    )
