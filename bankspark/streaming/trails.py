"""Append-only statement and audit streams that reuse the batch jobs' transformations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankspark.functions.dates import BUSINESS_DATE
from bankspark.model.schemas import MONEY
from bankspark.plans.rules.movements import STATEMENT_COLUMNS, build_statement_lines
from bankspark.plans.rules.statuses import AUDITED_COLUMNS, build_audit_rows, is_audited
from bankspark.sources.bank import Bank
from bankspark.sources.buckets import BucketedCopy
from bankspark.sources.external import ExternalTables
from bankspark.streaming.feeds import FeedStream, TriggerConfig
from bankspark.streaming.tables import BatchLog

STATEMENT_SCHEMA = (
    f"transfer_id bigint, account_id bigint, statement_on date, amount {MONEY}, balance {MONEY}, "
    "reference string, description string"
)


def stream_statement_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = BUSINESS_DATE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append a statement line for each transfer as it arrives, and return all lines.

    Each micro-batch looks up its accounts in a bucketed copy of the table, which is never shuffled. Only
    those accounts are joined to the transfers. The join runs outside the streaming plan so that skewed
    partitions can be split.
    """
    stream = FeedStream(spark, source, target, "statements", pace)
    statement_log = BatchLog(spark, f"{stream.folder}/lines", STATEMENT_SCHEMA)
    catalog = ExternalTables(spark)
    bucketed_accounts = BucketedCopy(
        catalog, f"{stream.folder}/accounts", f"account_id bigint, balance {MONEY}"
    )

    def process_batch(transfers_df: DataFrame, batch_id: int) -> None:
        accounts_df = bucketed_accounts.rows_for(
            stream.paths_of("accounts"), transfers_df.select("source_account_id")
        )
        statement_log.append(
            build_statement_lines(accounts_df.hint("rebalance"), transfers_df, as_of),
            batch_id,
        )

    with catalog:
        stream.for_each_batch(
            stream.read("transfers", *STATEMENT_COLUMNS), process_batch
        )
    return statement_log.rows().drop("batch")


def stream_status_audit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append an audit row for each card or fee update as it arrives, and return the log."""
    stream = FeedStream(spark, source, target, "status_audit", pace)
    changes_df = stream.read("row_changes", *AUDITED_COLUMNS, where=is_audited())
    return stream.append_to(
        "log", build_audit_rows(Bank.open(spark, source), changes_df)
    )
