"""Ingest overlapping feed deliveries into a warehouse, report row counts and reconcile late-arriving rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from bankspark.functions.columns import alias_columns
from bankspark.functions.money import total
from bankspark.model.schemas import MONEY, TOTAL, get_primary_key, get_schema
from bankspark.operators.joins import union_all
from bankspark.plans.late_rows import RECONCILED_ROWS, RECONCILED_SCHEMA, catch_up
from bankspark.plans.quality.load import check_schema
from bankspark.session import run_concurrently
from bankspark.sources.bank import read_parquet
from bankspark.sources.files import Location
from bankspark.sources.run import Run, read_feeds


def ingest_delivery(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Atomically append new feed rows from the extracts at ``source`` to the warehouse and report row counts.

    Rows are deduplicated but not validated, and stored alongside rows written by jobs. A new warehouse is
    initialized from the source's snapshots. Returns, per feed, the counts of delivered, added and late rows
    (those with an id below a previously delivered one), plus the table's resulting row count and total amount.
    """
    feeds = read_validated_feeds(spark, source)
    return ingest_feeds(
        Run(spark, source, target, with_feeds=False), Location(spark, source).uri, feeds
    )


def reconcile_late_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply earlier customer merges, deletions and rekeys to late-arriving rows.

    ``source`` is a new delivery or the warehouse itself. The tables end up as if all rows had arrived on time:
    ids are resolved transitively to their current values, and rows that depend on a deleted row move to
    ``removed_<feed>`` with their removal reasons. References to rows that never existed are left unchanged.

    Returns all rows ``moved`` or ``removed`` so far, with the original and final customer for moved payments.
    """
    run = Run(spark, source, target)
    catch_up(run)
    return run.bank.log(RECONCILED_ROWS, RECONCILED_SCHEMA)


def read_validated_feeds(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read a delivery's feeds and validate their schemas. At least one feed must be present."""
    if not (feeds := read_feeds(spark, source)):
        raise FileNotFoundError(f"{source} holds none of the feeds")
    run_concurrently(
        spark, [partial(check_schema, spark, source, feed) for feed in feeds]
    )
    return feeds


def ingest_feeds(
    run: Run, delivery_name: str, feeds: Mapping[str, DataFrame]
) -> DataFrame:
    """Like ``ingest_delivery``, but ingest DataFrames from any source and record them under ``delivery_name``."""
    existing_paths = {feed: set(run.paths_of(feed)) for feed in feeds}
    delivery_number = run.take_in(delivery_name, feeds)
    counts = (
        _count_ingested_rows(run, feed, df, existing_paths[feed])
        for feed, df in feeds.items()
    )
    return union_all(counts).select(lit(delivery_number).alias("delivery_no"), "*")


def _count_ingested_rows(
    run: Run, feed: str, delivered_df: DataFrame, existing_paths: set[str]
) -> DataFrame:
    """Compute a feed's ingestion metrics. Ingestion is append-only, so existing and added files are each read once."""
    read_files = partial(read_parquet, run.spark, get_schema(feed))
    existing_df = read_files(sorted(existing_paths))
    added_df = read_files(sorted(set(run.paths_of(feed)) - existing_paths))
    primary_key = col(get_primary_key(feed))
    amount = col("amount") if "amount" in added_df.columns else lit(None).cast(MONEY)

    stats_aggs = alias_columns(
        rows=count("*"),
        amount=total(amount),
        highest=F.max(when(~run.is_own(feed), primary_key)),
    )
    existing_stats = existing_df.agg(struct(*stats_aggs)).scalar()
    added_df = added_df.select(
        *alias_columns(
            is_added=lit(True),
            is_late=primary_key < existing_stats["highest"],
            amount=amount,
        )
    )
    combined_df = union_all(
        [delivered_df.select(lit(False).alias("is_added")), added_df]
    )
    count_aggs = alias_columns(
        rows_delivered=count_if(~col("is_added")),
        rows_added=count_if("is_added"),
        rows_late=count_if("is_late"),
    )
    amounts = existing_stats["amount"], col("amount_added")
    return combined_df.agg(*count_aggs, total("amount").alias("amount_added")).select(
        lit(feed).alias("table_name"),
        "rows_delivered",
        "rows_added",
        "rows_late",
        (existing_stats["rows"] + col("rows_added")).alias("rows_stored"),
        coalesce(amounts[0] + amounts[1], *amounts).cast(TOTAL).alias("amount_stored"),
    )
