"""Business day close: ingest the day's delivery, then run all rules, requests and maintenance jobs that are due.

Each step commits independently and is then checkpointed, so an interrupted close resumes at the first
unfinished step. Steps are idempotent: one interrupted between its commit and its checkpoint reruns as a no-op.
"""

from collections.abc import Callable, Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, lit

from bankspark.functions.columns import alias_columns
from bankspark.functions.dates import BUSINESS_DATE, date_range
from bankspark.functions.money import total, coalesce_counts
from bankspark.model.constraints import RECORD_TABLES
from bankspark.model.schemas import FEED_TIMESTAMP_COLUMNS, TOTAL, get_primary_key
from bankspark.operators.joins import left_join_all, union_all
from bankspark.plans import rules
from bankspark.plans.cascades import get_retired_ids
from bankspark.plans.late_rows import RECONCILED_ROWS, RECONCILED_SCHEMA
from bankspark.plans.maintenance.accounts import (
    apply_investment_interest,
    reset_negative_accounts,
)
from bankspark.plans.maintenance.billing import monthly_report_snapshots
from bankspark.plans.maintenance.cards import card_expiry_notices
from bankspark.plans.maintenance.schedules import (
    run_daily_schedule,
    run_monthly_schedule,
)
from bankspark.plans.quality.deliveries import read_validated_feeds, reconcile_late_rows
from bankspark.plans.requests import run_request_queue
from bankspark.sources.bank import Bank
from bankspark.sources.files import Location
from bankspark.sources.run import Run
from bankspark.sources.scratch import new_shared_path, short_lived_intermediates

CONTROL_TOTALS = "control_totals"

# The amount column summed for each table's control total.
CONTROL_AMOUNTS = {
    "accounts": "balance",
    "cards": "balance",
    "fees": "total_amount",
    "fee_bills": "amount_due",
    "loans": "remaining",
    "payments": "amount",
    "card_movements": "amount",
    "transfers": "amount",
}

# Reconcile foreign keys first so that no rule processes a row that is about to be deleted. Apply the
# day's updates and movements before its requests, and the payment-driven rules after them.
DAILY_STEPS = (
    reconcile_late_rows,
    rules.merge_account_changes,
    rules.apply_change_feed,
    rules.rebill_on_base_change,
    rules.audit_status_changes,
    rules.post_card_movements,
    rules.withdrawal_velocity_blocks,
    rules.statement_lines,
    run_request_queue,
    rules.credit_fee_bills,
    rules.settle_covered_fees,
    rules.log_settled_payments,
)

_CLOSED_STEP_PREFIX = "closed "


class DayAlreadyClosed(Exception):
    """Raised when a day is closed out of order or a new delivery targets a closed day."""


def close_business_days(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_day: date = BUSINESS_DATE,
    last_day: date = BUSINESS_DATE + timedelta(1),
) -> DataFrame:
    """Close each day in a range: ingest its delivery, reconcile late rows, run rules, requests and due maintenance.

    ``source`` contains the feeds for the whole range. Each day ingests the rows with its date; the
    first day also gets all earlier and undated rows, and the last day all later ones. Weekly jobs run on
    Mondays and monthly jobs on the first of the month. Closed days are skipped and interrupted days resume.
    To close a day that has no delivery, pass a source that has already been ingested.

    Returns each day's control totals per table: stored row count and amount, the highest id ever used,
    and cumulative counts of retired ids and of late rows moved or removed.
    """
    target = target or new_shared_path(spark, "trial")
    source_uri = Location(spark, source).uri
    days = date_range(first_day, last_day)
    feeds = read_validated_feeds(spark, source)
    open_run = partial(Run, spark, source, target, with_feeds=False)
    for day in _get_open_days(open_run(), source_uri, days):
        _ingest_daily_delivery(
            open_run(), source_uri, feeds, day, is_last=day == last_day
        )
        steps = {f"{name} {day}": job for name, job in steps_due(day).items()}
        for step, job in steps.items():
            if step not in open_run().finished:
                with short_lived_intermediates():
                    job(spark, target, target)
                _commit_step(open_run(), step)
        run = open_run()
        run.append(
            CONTROL_TOTALS,
            control_totals(run.bank).select(lit(day).alias("closed_on"), "*"),
        )
        run.forget(*steps)
        _commit_step(run, f"{_CLOSED_STEP_PREFIX}{day}")
    return (
        open_run()
        .bank.table(CONTROL_TOTALS)
        .filter(col("closed_on").isin(days))
        .orderBy("closed_on", "table_name")
    )


def steps_due(day: date) -> dict[str, Callable]:
    """Return the jobs due on ``day`` by name, in run order. The daily schedule runs last so it sees all other changes."""
    steps = [partial(job) for job in DAILY_STEPS]
    if day.weekday() == 0:
        steps += [
            partial(reset_negative_accounts),
            partial(card_expiry_notices, first_day=day, last_day=day),
        ]
    if day.day == 1:
        steps += [
            partial(apply_investment_interest, as_of=day),
            partial(run_monthly_schedule, first_month=day, last_month=day),
            partial(monthly_report_snapshots, as_of=day),
        ]
    steps.append(partial(run_daily_schedule, first_day=day, last_day=day))
    return {step.func.__name__: step for step in steps}


def control_totals(bank: Bank) -> DataFrame:
    """Compute control totals for reconciling each non-empty table against the previous day or its source."""
    amounts_df = union_all(
        _select_ids_and_amounts(bank, table)
        for table in (*RECORD_TABLES, "row_changes", "requests")
    )
    stored_aggs = alias_columns(
        rows_stored=count("*"),
        amount_stored=total("amount"),
        highest_stored=F.max("row_id"),
    )
    late_row_aggs = {
        f"late_rows_{action}": count_if(col("action") == action)
        for action in ("moved", "removed")
    }
    return left_join_all(
        amounts_df.groupBy("table_name").agg(*stored_aggs),
        "table_name",
        bank.id_marks(),
        get_retired_ids(bank)
        .groupBy("table_name")
        .agg(count("*").alias("ids_retired")),
        bank.log(RECONCILED_ROWS, RECONCILED_SCHEMA)
        .groupBy("table_name")
        .agg(*alias_columns(**late_row_aggs)),
    ).select(
        "table_name",
        "rows_stored",
        "amount_stored",
        greatest("highest_stored", "highest_id").alias("highest_id"),
        *coalesce_counts("ids_retired", *late_row_aggs),
    )


def _select_ids_and_amounts(bank: Bank, table: str) -> DataFrame:
    amount = expr(CONTROL_AMOUNTS.get(table, "NULL")).cast(TOTAL).alias("amount")
    return bank.rows(table, amount).select(
        *alias_columns(table_name=lit(table), row_id=get_primary_key(table)), "amount"
    )


def _get_open_days(run: Run, source_uri: str, days: list[date]) -> list[date]:
    closed_days = {
        date.fromisoformat(step.removeprefix(_CLOSED_STEP_PREFIX))
        for step in run.finished
        if step.startswith(_CLOSED_STEP_PREFIX)
    }
    open_days = sorted(set(days) - closed_days)
    if open_days and closed_days and open_days[0] < max(closed_days):
        raise DayAlreadyClosed(f"{open_days[0]} cannot close after {max(closed_days)}")
    if not open_days and source_uri not in run.deliveries:
        raise DayAlreadyClosed(
            f"{days[-1]} is closed; deliver {source_uri} with a later day"
        )
    return open_days


def _ingest_daily_delivery(
    run: Run, source_uri: str, feeds: Mapping[str, DataFrame], day: date, is_last: bool
) -> None:
    """Ingest one day's batch. The last batch is recorded under ``source_uri``, marking the source as fully ingested."""
    delivery_name = source_uri if is_last else f"{source_uri} until {day}"
    if delivery_name in run.deliveries or source_uri in run.deliveries:
        return
    has_previous_batch = f"{source_uri} until {day - timedelta(1)}" in run.deliveries

    def filter_daily_batch(feed: str, df: DataFrame) -> DataFrame:
        event_time = col(FEED_TIMESTAMP_COLUMNS[feed])
        df = df.filter(event_time >= day) if has_previous_batch else df
        return (
            df
            if is_last
            else df.filter(event_time.isNull() | (event_time < day + timedelta(1)))
        )

    run.take_in(
        delivery_name,
        {feed: filter_daily_batch(feed, df) for feed, df in feeds.items()},
    )


def _commit_step(run: Run, step: str) -> None:
    run.begin(step)
    run.commit()
