"""Fee settlement over a stream of payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, when

from bankspark.functions.money import total
from bankspark.model.schemas import TOTAL
from bankspark.sources.bank import Bank
from bankspark.sources.pruning import build_id_range_filter
from bankspark.streaming.feeds import FeedStream, TriggerConfig
from bankspark.streaming.tables import UpsertTable


def stream_fee_settlement(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert running payment totals per fee, mark fully covered fees as paid, and return the settlement table.

    All payments with a positive amount are included, regardless of status.
    """
    stream = FeedStream(spark, source, target, "fee_settlement", pace)
    schema = f"fee_id bigint, payment_count bigint, paid_total {TOTAL}, status string"
    settlements = UpsertTable(spark, f"{stream.folder}/settlements", schema, ["fee_id"])
    payment_totals_df = (
        stream.read(
            "payments",
            "fee_id",
            "amount",
            where=isnotnull("fee_id") & (col("amount") > 0),
        )
        .groupBy("fee_id")
        .agg(count("*").alias("payment_count"), total("amount").alias("paid_total"))
    )
    status = when(col("paid_total") >= col("total_amount"), "paid").otherwise(
        col("status")
    )

    def upsert_settlements(batch_df: DataFrame, batch_id: int) -> None:
        range_filter = build_id_range_filter("fee_id", batch_df.select("fee_id"))
        fees_df = Bank.open(spark, source).fees(
            "total_amount", "status", where=range_filter
        )
        settlements.upsert(
            batch_df.join(fees_df, "fee_id").select(
                *batch_df.columns, status.alias("status")
            ),
            batch_id,
        )

    stream.for_each_batch(payment_totals_df, upsert_settlements)
    return settlements.current()
