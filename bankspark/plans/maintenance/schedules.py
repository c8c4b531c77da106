"""Scheduler-agnostic entry points for daily and monthly maintenance.

Each day or month is one atomic commit covering its table changes, log rows and completion
checkpoint. Rerunning a range resumes at the first unfinished period.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from bankspark.functions.columns import alias_columns
from bankspark.functions.dates import BUSINESS_DATE, add_months, date_range, month_range
from bankspark.model.schemas import FEEDS, get_primary_key
from bankspark.operators.changes import apply_rules
from bankspark.operators.joins import union_all
from bankspark.plans.maintenance import policies
from bankspark.plans.maintenance.billing import (
    PENDING_FEE_REPORT,
    build_snapshot_rows,
    get_pending_fee_totals,
)
from bankspark.plans.maintenance.sweeps import (
    purge_history,
    update_statuses,
    update_card_statuses,
)
from bankspark.session import run_concurrently
from bankspark.sources.run import Run
from bankspark.sources.scratch import materialize

DAILY_LOG = "daily_log"
MONTHLY_LOG = "monthly_log"


def run_daily_schedule(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_day: date = BUSINESS_DATE,
    last_day: date = BUSINESS_DATE + timedelta(2),
) -> DataFrame:
    """For each day: close loans, mark overdue payments, block accounts, block and expire cards, purge old history.

    Returns the number of rows changed per job and day in the range.
    """
    run = Run(spark, source, target)
    days = date_range(first_day, last_day)
    for day in days:
        if run.begin(f"daily {day}"):
            _run_daily_jobs(run, day)
            run.commit()
    return (
        run.bank.table(DAILY_LOG)
        .filter(col("run_on").isin(days))
        .orderBy("run_on", "job")
    )


def run_monthly_schedule(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_month: date = add_months(BUSINESS_DATE, 1),
    last_month: date = add_months(BUSINESS_DATE, 2),
) -> DataFrame:
    """On the first of each month: bill fees, renew and expire cards, refresh dormancy, report pending fees.

    Returns the number of rows added or changed per job and month in the range.
    """
    run = Run(spark, source, target)
    month_starts = month_range(first_month, last_month)
    for day in month_starts:
        if run.begin(f"monthly {day}"):
            _run_monthly_jobs(run, day)
            run.commit()
    return (
        run.bank.table(MONTHLY_LOG)
        .filter(col("run_on").isin(month_starts))
        .orderBy("run_on", "job")
    )


def _run_daily_jobs(run: Run, day: date) -> None:
    """Stage the daily updates and log their row counts. Only the card rules depend on one another."""
    rules = {
        "loans": policies.loan_payoff_rule(),
        "payments": policies.overdue_payment_rule(day),
        "accounts": policies.overdrawn_account_rule(),
    }
    counts = [
        _count_flagged_rows(table, update_statuses(run, table, rule), [rule.name])
        for table, rule in rules.items()
    ]

    card_job_names = [rule.name for rule in policies.daily_card_rules(day)]
    counts.append(
        _count_flagged_rows("cards", update_card_statuses(run, day), card_job_names)
    )

    purged_ids = purge_history(run, day).select("change_id").distinct()
    counts.append(_count_changed_rows("purge_history", purged_ids))
    run.append(DAILY_LOG, _log(day, counts))


def _run_monthly_jobs(run: Run, day: date) -> None:
    """Run the three monthly steps concurrently, since none reads another's output."""
    steps = [
        partial(step, run, day)
        for step in (_bill_fees, _review_cards, _report_pending_fees)
    ]
    run.append(MONTHLY_LOG, _log(day, run_concurrently(run.spark, steps)))


def _bill_fees(run: Run, day: date) -> DataFrame:
    return _count_changed_rows(
        "bill", run.record("fee_bills", policies.build_new_bills(run.bank, day))
    )


def _review_cards(run: Run, day: date) -> DataFrame:
    rules = [policies.monthly_expiry_rule(day), *policies.dormancy_rules(day)]
    job_names = ["renew", *(rule.name for rule in rules)]
    cards = policies.with_last_payment(run.bank, run.bank.cards("status", "expires_on"))
    changed_df = materialize(
        apply_rules(policies.apply_card_renewals(cards, day), *rules).filter(
            " OR ".join(job_names)
        )
    )
    run.merge("cards", changed_df, "card_id", status="status", expires_on="expires_on")
    return _count_flagged_rows("cards", changed_df, job_names)


def _report_pending_fees(run: Run, day: date) -> DataFrame:
    snapshot = build_snapshot_rows(
        run, PENDING_FEE_REPORT, get_pending_fee_totals(run.bank), day
    )
    return _count_changed_rows("snapshot", run.record(PENDING_FEE_REPORT, snapshot))


def _count_flagged_rows(table: str, df: DataFrame, flags: list[str]) -> DataFrame:
    changed_df = df.filter(" OR ".join(flags)).select(get_primary_key(table), *flags)
    if table in FEEDS:
        changed_df = changed_df.distinct()
    return changed_df.agg(*[count_if(flag).alias(flag) for flag in flags]).unpivot(
        [], flags, "job", "rows_changed"
    )


def _count_changed_rows(job: str, df: DataFrame) -> DataFrame:
    return df.agg(*alias_columns(job=lit(job), rows_changed=count("*")))


def _log(day: date, counts: list[DataFrame]) -> DataFrame:
    return union_all(counts).select(lit(day).alias("run_on"), "job", "rows_changed")
