"""Process pending requests of all types in a single run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bankspark.functions.columns import alias_columns
from bankspark.operators.joins import flag_matches, union_all
from bankspark.plans.requests import accounts, customers, fees, payments
from bankspark.plans.requests.intake import (
    REFUSED_REQUESTS,
    RequestRun,
    receipts_table_name,
)
from bankspark.sources.bank import Bank
from bankspark.sources.run import Run
from bankspark.sources.scratch import new_shared_path, short_lived_intermediates

# Jobs by request type, in dependency order: rows are created, then used, then closed or deleted.
# Rekeying runs last because the other requests reference customers by their old ids.
# Customer deletion precedes account deletion so that the debt check sees all of a customer's accounts.
JOBS = {
    "open_account": accounts.screen_new_accounts,
    "onboard": customers.onboard_customers,
    "new_card": accounts.screen_new_cards,
    "quote": fees.record_quotes,
    "tier_fee": fees.issue_fees_with_tier_discount,
    "dated_fee": fees.issue_fees_with_dated_discount,
    "fixed_discount": fees.apply_fixed_discounts,
    "fee_payment": payments.process_payments,
    "cash_payment": payments.record_cash_payments,
    "reference": payments.hand_out_references,
    "close_account": accounts.close_accounts,
    "delete_customer": customers.delete_customers,
    "delete_account": accounts.delete_accounts,
    "rekey": customers.cascade_rekey,
}


def run_request_queue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process all pending requests one type at a time, so that each job sees the changes from earlier jobs.

    Each job commits its receipts together with its data changes, so an interrupted run can resume.
    Requests of an unknown type are refused under the type ``other``. Returns one receipt per request.
    """
    target = target or new_shared_path(spark, "trial")
    for request_type in _get_pending_request_types(Run(spark, source, target).bank):
        with short_lived_intermediates():
            JOBS[request_type](spark, source, target)

    run = RequestRun(spark, source, target, "other", strict=False)
    unsupported = run.bank.rows(
        "requests",
        *alias_columns(outcome=lit("unknown_type")),
        where=~col("request_type").isin(*JOBS),
    )
    run.decide(run.not_yet_in(run.receipts_table, unsupported, "request_id"))
    run.commit()
    receipts = union_all(_read_receipts(run.bank))
    return flag_matches(
        receipts, run.bank.table(REFUSED_REQUESTS).select("request_id"), "refused"
    )


def _get_pending_request_types(bank: Bank) -> list[str]:
    """Return the known request types that have a request without a receipt, in job execution order."""
    pending = bank.table("requests").filter(col("request_type").isin(*JOBS))
    if receipts := _read_receipts(bank):
        pending = pending.join(union_all(receipts), "request_id", "anti")
    pending_types = {
        request_type
        for (request_type,) in pending.select("request_type").distinct().collect()
    }
    return [request_type for request_type in JOBS if request_type in pending_types]


def _read_receipts(bank: Bank) -> list[DataFrame]:
    return [
        bank.table(receipts_table_name(request_type)).select(
            "request_id", lit(request_type).alias("request_type"), "outcome"
        )
        for request_type in [*JOBS, "other"]
        if receipts_table_name(request_type) in bank.table_names
    ]
