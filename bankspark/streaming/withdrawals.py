"""Streaming checks of withdrawal count limits on card movements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count

from bankspark.functions.dates import truncate_to_day
from bankspark.functions.money import total
from bankspark.model.schemas import TIME, TOTAL
from bankspark.operators.joins import join_aggregate
from bankspark.operators.velocity import (
    CARD_DAY_KEYS,
    WITHDRAWAL_LIMIT,
    get_adjacent_days,
    with_trailing_24h_counts,
)
from bankspark.sources.external import ExternalTables
from bankspark.sources.scratch import materialize
from bankspark.streaming.feeds import FeedStream, TriggerConfig
from bankspark.streaming.history import HistoryTable
from bankspark.streaming.tables import UpsertTable

WITHDRAWAL_SCHEMA = f"movement_id bigint, card_id bigint, ts {TIME}, day date"


def stream_velocity_blocks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    limit: int = WITHDRAWAL_LIMIT,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain and return a table of cards to block for ``limit`` or more withdrawals within 24 hours.

    Withdrawals are stored in a table partitioned by day, and each micro-batch is counted together with
    the same cards' history on adjacent days. Counts only increase, so a late-arriving withdrawal can move
    ``blocked_at`` earlier but never removes a block.
    """
    stream = FeedStream(spark, source, target, "velocity_blocks", pace)
    catalog = ExternalTables(spark)
    history = HistoryTable(catalog, f"{stream.folder}/withdrawals", WITHDRAWAL_SCHEMA)
    blocked_cards = UpsertTable(
        spark,
        f"{stream.folder}/blocks",
        f"card_id bigint, blocked_at {TIME}",
        ["card_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        withdrawals_df = batch_df.withColumn("day", truncate_to_day("ts"))
        history.append(withdrawals_df, batch_id)
        if batch_id > 0:
            withdrawals_df = withdrawals_df.unionByName(
                materialize(_read_adjacent_days(history, withdrawals_df, batch_id))
            )
        violations_df = with_trailing_24h_counts(withdrawals_df).filter(
            col("trailing_count") >= limit
        )
        first_violations_df = violations_df.groupBy("card_id").agg(
            F.min("ts").alias("found_at")
        )
        joined_df = first_violations_df.join(
            blocked_cards.current(batch_id), "card_id", "left"
        )
        updates_df = joined_df.filter("blocked_at IS NULL OR found_at < blocked_at")
        blocked_cards.upsert(
            updates_df.select("card_id", col("found_at").alias("blocked_at")), batch_id
        )

    stream_df = stream.read(
        "card_movements", "card_id", "ts", where=col("kind") == "withdrawal"
    )
    with catalog:
        stream.for_each_batch(stream_df, process_batch)
    return blocked_cards.current()


def _read_adjacent_days(
    history: HistoryTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Read the stored withdrawals that may share a 24-hour window with a withdrawal in this batch."""
    card_days_df = get_adjacent_days(batch_df)
    (days,) = card_days_df.agg(collect_set("day")).first()
    partition_filter = col("day").isin(days)
    return history.rows(
        batch_id,
        partition_filter,
        lambda df: join_aggregate(df, card_days_df, CARD_DAY_KEYS, "semi"),
    )


def stream_daily_withdrawal_limits(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    limit: int = WITHDRAWAL_LIMIT,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain and return a table of each card's calendar days with ``limit`` or more withdrawals."""
    stream = FeedStream(spark, source, target, "daily_withdrawal_limits", pace)
    schema = f"card_id bigint, withdrawn_on date, withdrawal_count bigint, withdrawn_total {TOTAL}"
    flagged_days = UpsertTable(
        spark, f"{stream.folder}/flagged_days", schema, ["card_id", "withdrawn_on"]
    )
    daily_totals_df = (
        stream.read(
            "card_movements",
            "card_id",
            "ts",
            "amount",
            where=col("kind") == "withdrawal",
        )
        .groupBy("card_id", truncate_to_day("ts").alias("withdrawn_on"))
        .agg(
            count("*").alias("withdrawal_count"),
            total("amount").alias("withdrawn_total"),
        )
    )
    stream.for_each_batch(
        daily_totals_df.filter(col("withdrawal_count") >= limit), flagged_days.upsert
    )
    return flagged_days.current()
