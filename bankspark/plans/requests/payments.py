"""Request jobs that record payments and allocate payment references."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    regexp_extract,
    upper,
    when,
)

from bankspark.functions.columns import (
    any_null,
    first_matching_label,
    nullify_unless,
    status_is,
)
from bankspark.functions.money import zero_if_null
from bankspark.functions.text import payment_code, zero_pad
from bankspark.operators.changes import build_table_rows, assign_sequential_ids
from bankspark.operators.joins import join_aggregate, flag_matches
from bankspark.operators.ordered import OrderedGroups
from bankspark.plans.requests.intake import RequestRun
from bankspark.session import run_concurrently
from bankspark.sources.bank import Bank, Source
from bankspark.sources.scratch import materialize

FEE_PAYMENT_ARGUMENTS = ("fee_id", "amount", "pay_method", "reference", "employee_code")
CASH_RECEIPT_COLUMNS = ("customer_id", "amount", "paid_at", "reference", "payment_id")
MAX_DESCRIPTION_LENGTH = 120
_APPENDED_FEEDS = ("payments", "row_changes")

# Payments for a fee with an unknown card are posted to this account id, so ``orphan_rows`` reports them.
SUSPENSE_ACCOUNT = -1

# A numbered payment reference is an alphabetic prefix immediately followed by a sequence number.
PREFIX_PATTERN = "[A-Za-z]{1,10}"
NUMBERED_REFERENCE_PATTERN = rf"\A({PREFIX_PATTERN})([0-9]{{1,18}})\z"


def process_payments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    require_full: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Record the requested fee payments, add a history row for each and mark their pending fees as paid.

    By default, any payment settles a pending fee. With ``require_full``, a single payment must cover
    the fee's total. Fees in any other status are unchanged.
    """
    run = RequestRun(spark, source, target, "fee_payment", strict)
    requests = materialize(run.open_requests("requested_at", *FEE_PAYMENT_ARGUMENTS))
    last_payment_id, last_change_id = run_concurrently(
        spark, [partial(run.last_own_id, feed) for feed in _APPENDED_FEEDS]
    )
    requests = assign_sequential_ids(
        requests, "request_id", run.bank.table("payments"), after=last_payment_id
    )
    recorded = run.decide(
        validate_fee_payments(run.bank, requests, require_full), "recorded"
    )
    run.append("payments", _build_fee_payment_rows(run.bank, recorded))
    run.append(
        "row_changes",
        _build_initial_history_rows(recorded, last_change_id - last_payment_id),
    )
    run.merge(
        "fees",
        recorded.filter("status_before != status_after"),
        "fee_id",
        status="status_after",
    )
    return run.finish(
        "outcome", "fee_id", "amount", "status_before", "status_after", "payment_id"
    )


def _build_fee_payment_rows(bank: Bank, recorded: DataFrame) -> DataFrame:
    """Build payment rows using the fee's customer and its card's account, since a request identifies only the fee."""
    df = recorded.join(bank.cards("account_id"), "card_id", "left")
    df = df.fillna({"account_id": SUSPENSE_ACCOUNT})
    payment_columns = [
        "payment_id",
        "customer_id",
        "account_id",
        *FEE_PAYMENT_ARGUMENTS,
    ]
    return build_table_rows(
        "payments",
        df,
        *payment_columns,
        payment_type=lit("fee"),
        paid_at="requested_at",
    )


def _build_initial_history_rows(recorded: DataFrame, id_offset: int) -> DataFrame:
    return build_table_rows(
        "row_changes",
        recorded,
        "payment_id",
        change_id=col("payment_id") + id_offset,
        entity=lit("payment"),
        changed_at="requested_at",
        old_status=lit("initial"),
        new_status=lit("completed"),
    )


def validate_fee_payments(
    bank: Bank, requests: DataFrame, require_full: bool
) -> DataFrame:
    """Return a receipt for each fee payment request, with the fee's status just before and after it."""
    flagged = flag_matches(requests, bank.codes("employee"), "known_employee")
    is_incomplete = any_null("fee_id", "amount", "pay_method")
    is_unknown_employee = isnotnull("employee_code") & ~col("known_employee")
    can_settle = ~is_incomplete & ~is_unknown_employee
    if require_full:
        full_payments = requests.join(bank.fees("total_amount"), "fee_id").filter(
            "amount >= total_amount"
        )
        flagged = flag_matches(flagged, full_payments.select("request_id"), "in_full")
        can_settle &= col("in_full")
    fees = (
        flagged.groupBy("fee_id")
        .agg(F.min(when(can_settle, col("request_id"))).alias("settled_by"))
        .join(
            bank.fees("card_id", "customer_id", "status", lit(True).alias("known_fee")),
            "fee_id",
        )
    )

    def mark_paid_when(condition: str) -> Column:
        return when(status_is("pending") & expr(condition), "paid").otherwise(
            col("status")
        )

    outcome = first_matching_label(
        missing_value=is_incomplete,
        unknown_fee=isnull("known_fee"),
        unknown_employee=is_unknown_employee,
        otherwise="recorded",
    )
    return (
        join_aggregate(flagged, fees, "fee_id")
        .select(
            *requests.columns,
            "card_id",
            "customer_id",
            outcome.alias("outcome"),
            mark_paid_when("request_id > settled_by").alias("status_before"),
            mark_paid_when("request_id >= settled_by").alias("status_after"),
        )
        .withColumns(
            nullify_unless(
                col("outcome") == "recorded",
                "status_before",
                "status_after",
                "payment_id",
            )
        )
    )


def record_cash_payments(
    spark: SparkSession, source: str, target: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Record the requested cash payments as completed, generating a unique payment code for each."""
    run = RequestRun(spark, source, target, "cash_payment", strict)
    payments = run.bank.table("payments")
    requests = run.open_requests("requested_at", "account_id", "amount", "description")
    requests = with_payment_codes(requests, payments)
    requests = assign_sequential_ids(
        requests, "request_id", payments, after=run.last_own_id("payments")
    )
    recorded = run.decide(validate_cash_payments(run.bank, requests), "recorded")
    cash_literals = dict.fromkeys(["payment_type", "pay_method"], lit("cash"))
    run.append(
        "payments",
        build_table_rows(
            "payments", recorded, "account_id", *CASH_RECEIPT_COLUMNS, **cash_literals
        ),
    )
    return run.finish("outcome", *CASH_RECEIPT_COLUMNS)


def validate_cash_payments(bank: Bank, requests: DataFrame) -> DataFrame:
    """Return a receipt for each cash payment request. Account status does not affect the outcome."""
    outcome = first_matching_label(
        missing_value=any_null("account_id", "amount", "description"),
        too_long=length("description") > MAX_DESCRIPTION_LENGTH,
        bad_amount=col("amount") <= 0,
        unknown_account=isnull("customer_id"),
        otherwise="recorded",
    )
    return (
        requests.join(bank.accounts("customer_id"), "account_id", "left")
        .withColumns({"outcome": outcome, "paid_at": col("requested_at")})
        .withColumns(
            nullify_unless(col("outcome") == "recorded", *CASH_RECEIPT_COLUMNS)
        )
    )


def with_payment_codes(requests: DataFrame, payments: DataFrame) -> DataFrame:
    """Generate a ``reference`` for each request, retrying any that collide with an existing payment's."""
    requests = requests.withColumn("attempt", lit(0))
    while True:
        candidates = requests.withColumn(
            "reference", payment_code("request_id", "attempt")
        )
        collisions = (
            payments.select("reference")
            .join(candidates, "reference")
            .select("request_id")
        )
        if collisions.isEmpty():
            return candidates.drop("attempt")
        flagged = flag_matches(requests, collisions.distinct(), "clash")
        requests = materialize(
            flagged.withColumn("attempt", expr("attempt + int(clash)")).drop("clash")
        )


def last_reference_number(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sequence number of the most recent payment for each reference prefix."""
    return _get_last_reference_numbers(Bank.open(spark, source))


def next_payment_references(spark: SparkSession, source: Source) -> DataFrame:
    """Generate the next references in each prefix's sequence, in request order. Nothing is written.

    Prefixes are case-insensitive, and numbers are zero-padded to at least three digits. A request
    whose prefix isn't 1 to 10 letters gets nulls.
    """
    bank = Bank.open(spark, source)
    return _assign_references(
        bank.requests("reference", "reference"), _get_last_reference_numbers(bank)
    ).drop("number")


def hand_out_references(
    spark: SparkSession, source: str, target: str, *, strict: bool = False
) -> None:
    """Allocate references like ``next_payment_references``, recording receipts so later batches can't reuse them."""
    run = RequestRun(spark, source, target, "reference", strict)
    last_numbers = _get_last_reference_numbers(run.bank).drop("payment_id")
    if run.receipts_table in run.bank.table_names:
        allocated = run.bank.table(run.receipts_table).selectExpr(
            "prefix", "number AS last_number"
        )
        last_numbers = (
            last_numbers.union(allocated)
            .groupBy("prefix")
            .agg(F.max("last_number").alias("last_number"))
        )
    outcome = first_matching_label(bad_prefix=isnull("prefix"), otherwise="handed_out")
    references = _assign_references(run.open_requests("reference"), last_numbers)
    run.decide(references.withColumn("outcome", outcome), "handed_out")
    run.commit()


def _assign_references(requests: DataFrame, last_numbers: DataFrame) -> DataFrame:
    prefix = when(col("reference").rlike(rf"\A{PREFIX_PATTERN}\z"), upper("reference"))
    requests = requests.select("request_id", prefix.alias("prefix"))
    numbered = (
        OrderedGroups.of(requests, "prefix", "request_id").with_row_number("turn").rows
    )
    last_number = when(isnotnull("prefix"), zero_if_null("last_number"))
    return join_aggregate(numbered, last_numbers, "prefix").select(
        "request_id",
        "prefix",
        last_number.alias("last_number"),
        (last_number + col("turn")).alias("number"),
        concat("prefix", zero_pad(last_number + col("turn"), 3)).alias("new_reference"),
    )


def _get_last_reference_numbers(bank: Bank) -> DataFrame:
    sequence_number = regexp_extract("reference", NUMBERED_REFERENCE_PATTERN, 2).cast(
        "bigint"
    )
    return (
        bank.table("payments")
        .filter(col("reference").rlike(NUMBERED_REFERENCE_PATTERN))
        .groupBy(
            upper(regexp_extract("reference", NUMBERED_REFERENCE_PATTERN, 1)).alias(
                "prefix"
            )
        )
        .agg(
            F.max("payment_id").alias("payment_id"),
            max_by(sequence_number, "payment_id").alias("last_number"),
        )
    )
