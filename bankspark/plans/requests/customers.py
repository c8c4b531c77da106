"""Request jobs that onboard, delete and rekey customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    right,
    sha2,
    trim,
)

from bankspark.functions.columns import (
    any_null,
    first_matching_label,
    alias_columns,
    nullify_unless,
)
from bankspark.functions.dates import truncate_to_day
from bankspark.functions.money import coalesce_counts
from bankspark.functions.text import normalize_text
from bankspark.model.constraints import IDENTITY_COLUMNS
from bankspark.operators.changes import (
    highest_id,
    build_table_rows,
    assign_sequential_ids,
)
from bankspark.operators.claims import get_earliest_on_all_keys, resolve_claims_in_order
from bankspark.operators.joins import join_aggregate, flag_matches
from bankspark.plans.cascades import (
    REKEYED_ROWS,
    cascade_delete,
    rekey_with_dependents,
    get_retired_ids,
)
from bankspark.plans.late_rows import catch_up
from bankspark.plans.relations import sum_by_customer
from bankspark.plans.requests.intake import RequestRun
from bankspark.sources.bank import Bank, Source
from bankspark.sources.run import DELETED_ROWS
from bankspark.sources.scratch import materialize


def onboard_customers(
    spark: SparkSession, source: str, target: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Register the requested customers, each with an active initial card and no password or PIN.

    A request is a duplicate if its email or identity number matches an existing customer or an
    earlier accepted request.
    """
    run = RequestRun(spark, source, target, "onboard", strict)
    personal_columns = ["full_name", *IDENTITY_COLUMNS]
    requests = run.open_requests(
        "requested_at", *personal_columns, "card_type", "account_id", "amount", "due_on"
    )
    onboarded = run.decide(validate_applicants(run.bank, requests), "onboarded")
    run.append(
        "customers",
        build_table_rows(
            "customers",
            onboarded,
            "customer_id",
            *personal_columns,
            registered_on="requested_at",
        ),
    )
    run.append("cards", _build_initial_cards(run.bank, onboarded))
    return run.finish("outcome", "customer_id", "card_token", "last_four")


def _build_initial_cards(bank: Bank, onboarded: DataFrame) -> DataFrame:
    id_offset = col("customer_id") - highest_id(bank.used_ids("customers"))
    return build_table_rows(
        "cards",
        onboarded,
        "customer_id",
        "account_id",
        "card_type",
        card_id=highest_id(bank.used_ids("cards")) + id_offset,
        card_number="card_token",
        category=lit("credit"),
        credit_limit="amount",
        issued_at="requested_at",
        expires_on="due_on",
    )


def validate_applicants(bank: Bank, requests: DataFrame) -> DataFrame:
    """Return a receipt for each onboarding request, with sequential customer ids. All request columns are required."""
    dedup_keys = [f"{column}_key" for column in IDENTITY_COLUMNS]
    flagged = materialize(_validate_against_bank(bank, requests))
    eligible = flagged.filter("complete AND NOT is_customer AND known_references")
    accepted = resolve_claims_in_order(eligible, "request_id", dedup_keys)

    is_duplicate = col("is_customer")
    for key in dedup_keys:
        flagged = flagged.join(
            accepted.select(key, col("request_id").alias(f"{key}_winner")), key, "left"
        )
        is_duplicate |= col(f"{key}_winner") < col("request_id")
    outcome = first_matching_label(
        missing_value=~col("complete"),
        duplicate=is_duplicate,
        unknown_reference=~col("known_references"),
        otherwise="onboarded",
    )
    new_ids = assign_sequential_ids(
        accepted.select("request_id"), "request_id", bank.used_ids("customers")
    )
    token = sha2(
        concat(
            col("customer_id").cast("string"),
            truncate_to_day("requested_at").cast("string"),
        ),
        256,
    )
    last_four = right(trim("document_no"), lit(4))
    return (
        flagged.join(new_ids, "request_id", "left")
        .select(
            *requests.columns,
            "customer_id",
            *alias_columns(outcome=outcome, card_token=token, last_four=last_four),
        )
        .withColumns(nullify_unless(col("outcome") == "onboarded", "last_four"))
    )


def _validate_against_bank(bank: Bank, requests: DataFrame) -> DataFrame:
    """Add normalized deduplication keys and the validation flags that don't depend on other requests."""
    df = requests.withColumns(
        {"complete": ~any_null(*requests.columns), "is_customer": lit(False)}
    )
    for column in IDENTITY_COLUMNS:
        key = f"{column}_key"
        customer_counts = (
            bank.table("customers").groupBy(normalize_text(column).alias(key)).count()
        )
        df = join_aggregate(
            df.withColumn(key, normalize_text(column)), customer_counts, key
        )
        df = df.withColumn("is_customer", col("is_customer") | isnotnull("count")).drop(
            "count"
        )
    df = flag_matches(
        flag_matches(df, bank.accounts(), "known_account"),
        bank.codes("card_type"),
        "known_type",
    )
    return df.withColumn("known_references", col("known_account") & col("known_type"))


def screen_customer_deletions(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run ``delete_customers``: return the outcome of each request without deleting anything."""
    bank = Bank.open(spark, source)
    return _validate_deletions(bank, bank.requests("delete_customer", "customer_id"))


def delete_customers(
    spark: SparkSession, source: str, target: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Cascade-delete the requested customers who have no outstanding loans.

    Late-arriving rows that depend on previously deleted rows are also deleted. Returns the table and
    key of each row deleted so far.
    """
    run = RequestRun(spark, source, target, "delete_customer", strict)
    catch_up(run)
    accepted = run.decide(
        _validate_deletions(run.bank, run.open_requests("customer_id")), "deletable"
    )
    cascade_delete(run, "customers", accepted.select("customer_id"))
    run.commit()
    return run.bank.table(DELETED_ROWS)


def _validate_deletions(bank: Bank, requests: DataFrame) -> DataFrame:
    open_loans = bank.loans("account_id", where=col("remaining") > 0)
    loan_counts = sum_by_customer(
        bank.accounts("customer_id"), open_loans, open_loans=count("*")
    )
    customers = (
        bank.customers()
        .join(loan_counts, "customer_id", "left")
        .select("customer_id", *coalesce_counts("open_loans"))
    )
    outcome = first_matching_label(
        unknown_customer=isnull("open_loans"),
        has_debt=col("open_loans") > 0,
        otherwise="deletable",
    )
    return join_aggregate(requests, customers, "customer_id").select(
        *requests.columns, "open_loans", outcome.alias("outcome")
    )


def cascade_rekey(
    spark: SparkSession, source: str, target: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Apply the requested customer id changes and cascade them to every referencing table.

    The new id must not be a current or retired customer id, and no earlier request in the batch, even a
    refused one, may have the same old or new id. Late-arriving rows with an outdated id are remapped to
    the current one, across any number of rekeys. Returns every row-level id change so far.
    """
    run = RequestRun(spark, source, target, "rekey", strict)
    catch_up(run)
    requests = materialize(run.open_requests("customer_id", "new_customer_id"))
    accepted = run.decide(validate_rekeys(run.bank, requests), "rekeyed")
    rekey_with_dependents(
        run,
        "customers",
        accepted.select(*alias_columns(old_id="customer_id", new_id="new_customer_id")),
    )
    run.commit()
    return run.bank.table(REKEYED_ROWS).withColumnsRenamed(
        {"old_id": "old_customer_id", "new_id": "new_customer_id"}
    )


def validate_rekeys(bank: Bank, requests: DataFrame) -> DataFrame:
    """Return a receipt for each customer rekey request."""
    earliest_requests = get_earliest_on_all_keys(
        requests, "request_id", ["customer_id", "new_customer_id"]
    )
    flagged = flag_matches(requests, earliest_requests.select("request_id"), "is_first")
    flagged = flag_matches(flagged, bank.customers(), "known")
    flagged = flag_matches(flagged, bank.customers().toDF("new_customer_id"), "taken")
    retired_ids = (
        get_retired_ids(bank)
        .filter(col("table_name") == "customers")
        .select(*alias_columns(new_customer_id="row_id"))
    )
    flagged = flag_matches(flagged, retired_ids, "retired")
    outcome = first_matching_label(
        unknown_customer=~col("known"),
        missing_value=isnull("new_customer_id"),
        id_taken=col("taken"),
        id_retired=col("retired"),
        conflict=~col("is_first"),
        otherwise="rekeyed",
    )
    return flagged.select(*requests.columns, outcome.alias("outcome"))
