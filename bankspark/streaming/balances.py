"""Card balances over a stream of movements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, explode

from bankspark.functions.columns import alias_columns
from bankspark.functions.money import zero_if_null
from bankspark.model.constraints import CREDIT_KINDS, DEBIT_KINDS
from bankspark.model.schemas import MONEY
from bankspark.operators.posting import post_movements
from bankspark.sources.bank import read_parquet
from bankspark.sources.buckets import BucketedCopy
from bankspark.sources.external import ExternalTables
from bankspark.sources.scratch import materialize
from bankspark.streaming.feeds import FeedStream, TriggerConfig
from bankspark.streaming.history import HistoryTable, with_id_ranges
from bankspark.streaming.tables import UpsertTable

_ID_SCHEMA = "movement_id bigint, card_id bigint"
_POSTING_SCHEMA = f"{_ID_SCHEMA}, kind string, amount {MONEY}, outcome string, change {MONEY}, ids_up_to bigint"
_BALANCE_SCHEMA = f"card_id bigint, closing_balance {MONEY}, posted_count bigint, refused_count bigint, last_id bigint"


def stream_card_balances(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update each card's balance as movements arrive, refusing debits with insufficient funds.

    Movements are applied in id order regardless of arrival order. Returns the balances when the stream stops.
    """
    stream = FeedStream(spark, source, target, "card_balances", pace)
    ledger = CardLedger(spark, stream.folder)
    is_debit_or_credit = col("kind").isin(*DEBIT_KINDS, *CREDIT_KINDS)
    movements_df = stream.read(
        "card_movements", "card_id", "kind", "amount", where=is_debit_or_credit
    )
    with ledger.catalog:
        stream.for_each_batch(
            movements_df,
            lambda df, batch_id: ledger.post(stream.paths_of("cards"), df, batch_id),
        )
    return ledger.balances()


class CardLedger:
    """State and output tables for the card balance stream.

    An out-of-order movement can change the outcome of every movement that follows it. Posting
    history is therefore stored in tables rather than the state store, so that an affected card can be
    rolled back to just before the late movement and replayed. Other cards are updated incrementally.

    The history is partitioned by id range, so a replay reads only the ranges from the late id onward.
    Cards and balances use bucketed joins, so each micro-batch reads only the buckets containing its cards.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.catalog = ExternalTables(spark)
        self._cards = BucketedCopy(
            self.catalog, f"{folder}/cards", f"card_id bigint, balance {MONEY}"
        )
        self._postings = HistoryTable(
            self.catalog, f"{folder}/postings", _POSTING_SCHEMA
        )
        self._refusals = UpsertTable(
            spark,
            f"{folder}/refusals",
            f"{_ID_SCHEMA}, outcome string",
            ["movement_id"],
        )
        self._balances = UpsertTable(
            spark, f"{folder}/balances", _BALANCE_SCHEMA, ["card_id"]
        )
        self._balance_buckets = BucketedCopy(
            self.catalog, f"{folder}/balance_buckets", _BALANCE_SCHEMA
        )

    def balances(self) -> DataFrame:
        """Return the balance and the posted and refused counts for each card with movements."""
        return self._balances.current().drop("last_id")

    def refused_movements(self) -> DataFrame:
        """Return the currently refused movements, excluding those since covered by a late-arriving repayment."""
        return (
            self._refusals.current().filter(col("outcome") == "refused").drop("outcome")
        )

    def post(self, card_paths: list[str], batch_df: DataFrame, batch_id: int) -> None:
        """Post one micro-batch. Only state written by earlier batches is read, so retries are idempotent."""
        id_aggs = alias_columns(
            first_id=F.min("movement_id"), final_id=F.max("movement_id")
        )
        id_ranges_df = materialize(batch_df.groupBy("card_id").agg(*id_aggs))
        state_df = self._state_before(
            card_paths, id_ranges_df.drop("final_id"), batch_id
        )
        replay_df = self._overtaken(state_df, batch_id)
        state_df = _apply_postings(state_df, replay_df, -1)
        movements_df = batch_df.unionByName(replay_df.select(batch_df.columns))

        posted_df = post_movements(
            movements_df, state_df.select("card_id", "balance"), with_amounts=True
        )
        postings_df = materialize(posted_df.drop("balance_after"))
        bounds_df = id_ranges_df.select(
            explode(array("first_id", "final_id")).alias("movement_id")
        )
        self._postings.append(
            with_id_ranges(
                postings_df, "movement_id", bounds_df.union(replay_df[["movement_id"]])
            ),
            batch_id,
        )

        is_refused = col("outcome") == "refused"
        outcomes_df = postings_df.select("movement_id", "card_id", "outcome")
        reversed_refusals_df = outcomes_df.filter(~is_refused).join(
            replay_df.filter(is_refused), "movement_id", "semi"
        )
        self._refusals.upsert(
            outcomes_df.filter(is_refused).unionByName(reversed_refusals_df), batch_id
        )
        self._balances.upsert(
            _apply_postings(state_df, postings_df, 1).withColumnRenamed(
                "balance", "closing_balance"
            ),
            batch_id,
        )

    def _state_before(
        self, card_paths: list[str], first_ids_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return each known card in the batch with its prior balance and counts, and its ``first_id`` in the batch."""
        card_ids_df = first_ids_df.select("card_id")
        balances_df = self._balances.rows_for(
            card_ids_df, batch_id, self._balance_buckets
        )
        state_df = first_ids_df.join(
            self._cards.rows_for(card_paths, card_ids_df), "card_id"
        ).join(balances_df, "card_id", "left")
        return materialize(
            state_df.withColumn("balance", coalesce("closing_balance", "balance"))
        )

    def _overtaken(self, state_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the existing postings to replay: those with a higher id than their card's first new movement."""
        late_cards_df = state_df.filter(col("last_id") > col("first_id")).select(
            "card_id", "first_id"
        )
        (min_late_id,) = late_cards_df.agg(F.min("first_id")).first()
        if min_late_id is None:
            return read_parquet(state_df.sparkSession, _POSTING_SCHEMA, [])

        def filter_after_first_id(df: DataFrame) -> DataFrame:
            return (
                df.filter(col("movement_id") > min_late_id)
                .join(late_cards_df, "card_id")
                .filter("movement_id > first_id")
            )

        return materialize(
            self._postings.rows(
                batch_id, col("ids_up_to") > min_late_id, filter_after_first_id
            )
        )


def _apply_postings(
    state_df: DataFrame, postings_df: DataFrame, sign: int
) -> DataFrame:
    """Return the card state with postings applied (``sign`` 1) or rolled back (``sign`` -1)."""
    deltas_df = postings_df.groupBy("card_id").agg(
        F.sum("change").alias("change"),
        count_if(col("outcome") == "posted").alias("posted"),
        count_if(col("outcome") == "refused").alias("refused"),
        F.max("movement_id").alias("highest_id"),
    )
    return state_df.join(deltas_df, "card_id", "left").select(
        "card_id",
        *alias_columns(
            balance=(col("balance") + sign * zero_if_null("change")).cast(MONEY),
            posted_count=zero_if_null("posted_count") + sign * zero_if_null("posted"),
            refused_count=zero_if_null("refused_count")
            + sign * zero_if_null("refused"),
            last_id="highest_id",
        ),
    )
