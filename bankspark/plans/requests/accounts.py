"""Request jobs that open, close and delete accounts and issue cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    rtrim,
    when,
)

from bankspark.functions.columns import (
    first_matching_label,
    is_true,
    alias_columns,
    nullify_unless,
    status_is,
)
from bankspark.functions.money import zero_if_null, coalesce_counts
from bankspark.model.constraints import ALLOWED_VALUES
from bankspark.operators.changes import (
    build_table_rows,
    coalesce_defaults,
    assign_sequential_ids,
)
from bankspark.operators.claims import get_earliest_claims
from bankspark.operators.joins import join_aggregate, flag_matches
from bankspark.operators.ordered import OrderedGroups
from bankspark.plans.balances import zero_account_balances
from bankspark.plans.cascades import cascade_delete
from bankspark.plans.late_rows import catch_up
from bankspark.plans.relations import sum_by_customer, count_transfers_per_account
from bankspark.plans.requests.intake import RequestRun
from bankspark.sources.bank import Bank, Source

MAX_ACTIVE_CARDS = 3


def screen_new_accounts(
    spark: SparkSession, source: str, target: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Open the requested accounts. A customer is limited to one account per type, including closed accounts."""
    run = RequestRun(spark, source, target, "open_account", strict)
    requests = run.open_requests(
        "requested_at", "customer_id", "account_type", "amount", "status"
    )
    requests = assign_sequential_ids(
        requests, "request_id", run.bank.used_ids("accounts")
    )
    opened = run.decide(validate_account_requests(run.bank, requests), "opened")
    detail_columns = ["balance", "status", "opened_at", "account_id"]
    run.append(
        "accounts",
        build_table_rows(
            "accounts", opened, "customer_id", "account_type", *detail_columns
        ),
    )
    return run.finish("customer_id", "account_type", "outcome", *detail_columns)


def validate_account_requests(bank: Bank, requests: DataFrame) -> DataFrame:
    """Return a receipt for each new account request, using the declared defaults for a null balance or status."""
    is_valid_type = is_true(
        col("account_type").isin(*ALLOWED_VALUES["accounts"]["account_type"])
    )
    existing_accounts = bank.table("accounts").select("customer_id", "account_type")
    earliest_requests = get_earliest_claims(requests, existing_accounts, "request_id")
    outcome = first_matching_label(
        unknown_customer=~col("known_customer"),
        bad_type=~is_valid_type,
        has_type=~col("is_first"),
        otherwise="opened",
    )
    return (
        flag_matches(
            flag_matches(requests, bank.customers(), "known_customer"),
            earliest_requests,
            "is_first",
        )
        .withColumnsRenamed({"amount": "balance", "requested_at": "opened_at"})
        .withColumns(
            {"outcome": outcome, **coalesce_defaults("accounts", "balance", "status")}
        )
        .withColumns(
            nullify_unless(
                col("outcome") == "opened",
                "balance",
                "status",
                "opened_at",
                "account_id",
            )
        )
        .drop("known_customer", "is_first")
    )


def screen_new_cards(
    spark: SparkSession, source: str, target: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Issue the requested cards, refusing any request from a customer who already has three active cards."""
    run = RequestRun(spark, source, target, "new_card", strict)
    optional_columns = ["card_type", "status", "opening_amount", "expires_on"]
    requests = (
        run.open_requests(
            "requested_at", "account_id", "card_type", "status", "amount", "due_on"
        )
        .withColumnsRenamed(
            {
                "requested_at": "issued_at",
                "amount": "opening_amount",
                "due_on": "expires_on",
            }
        )
        .withColumns(coalesce_defaults("cards", *optional_columns))
    )
    accepted = run.decide(validate_card_requests(run.bank, requests), "accepted")
    cards = assign_sequential_ids(accepted, "request_id", run.bank.used_ids("cards"))
    card_columns = [
        "card_id",
        "customer_id",
        "account_id",
        "issued_at",
        *optional_columns,
    ]
    run.append(
        "cards",
        build_table_rows("cards", cards, *card_columns, balance="opening_amount"),
    )
    return run.finish("customer_id", "active_before", "outcome")


def validate_card_requests(bank: Bank, requests: DataFrame) -> DataFrame:
    """Return a receipt for each new card request, with the customer's active card count just before it.

    Requests for active cards are accepted only until the limit is reached, so the count can be
    computed as a running total that stops increasing at the limit.
    """
    owners = bank.accounts("customer_id")
    active_counts = sum_by_customer(
        owners, bank.cards("account_id", where=status_is("active")), held=count("*")
    )
    active_flag = status_is("active").cast("int")
    ordered = OrderedGroups.of(
        requests.join(owners, "account_id", "left"), "customer_id", "request_id"
    )
    uncapped_count = zero_if_null("held") + col("asked") - active_flag
    active_before = least(
        uncapped_count, greatest(zero_if_null("held"), lit(MAX_ACTIVE_CARDS))
    )
    outcome = first_matching_label(
        unknown_account=isnull("customer_id"),
        limit_reached=active_before >= MAX_ACTIVE_CARDS,
        otherwise="accepted",
    )
    return join_aggregate(
        ordered.with_running_total("asked", active_flag).rows,
        active_counts,
        "customer_id",
    ).select(
        *requests.columns,
        "customer_id",
        when(isnotnull("customer_id"), active_before).alias("active_before"),
        outcome.alias("outcome"),
    )


def close_accounts(
    spark: SparkSession, source: str, target: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Close every account matching a requested number: zero its balance, close its cards and reprice its fees.

    Account numbers are compared ignoring trailing spaces. Returns one row per account closed so far,
    as of its first closure.
    """
    run = RequestRun(spark, source, target, "close_account", strict)
    trimmed_number = rtrim("account_number")
    accounts = run.bank.table("accounts").withColumn("account_number", trimmed_number)
    requests = run.open_requests("account_number").withColumn(
        "account_number", trimmed_number
    )
    outcome = first_matching_label(
        missing_value=isnull("account_number"),
        unknown_account=isnull("count"),
        otherwise="closed",
    )
    receipts = join_aggregate(
        requests, accounts.groupBy("account_number").count(), "account_number"
    )
    accepted = run.decide(
        receipts.select(*requests.columns, outcome.alias("outcome")), "closed"
    )
    to_close = join_aggregate(
        accounts, accepted.select("account_number").distinct(), "account_number", "semi"
    )
    run.append_new(
        "closed_accounts",
        zero_account_balances(run, "account_closures", to_close, "closed"),
        "account_id",
    )
    run.commit()
    return run.bank.table("closed_accounts").select(
        "account_id",
        "old_status",
        "old_balance",
        *alias_columns(cards_closed="cards_changed"),
        "fees_repriced",
    )


def restricted_account_deletes(spark: SparkSession, source: Source) -> DataFrame:
    """Report which requested accounts are deletable, i.e. not referenced by any transfer. Nothing is written."""
    bank = Bank.open(spark, source)
    requested_accounts = (
        bank.table("requests")
        .filter((col("request_type") == "delete_account") & isnotnull("account_id"))
        .groupBy("account_id")
        .agg(F.min("request_id").alias("first_request_id"))
    )
    outcome = first_matching_label(
        unknown_account=~col("known"),
        restricted=col("transfer_count") > 0,
        otherwise="deletable",
    )
    return (
        flag_matches(requested_accounts, bank.accounts(), "known")
        .join(count_transfers_per_account(bank), "account_id", "left")
        .select(
            *requested_accounts.columns,
            *coalesce_counts("transfer_count"),
            outcome.alias("outcome"),
        )
    )


def delete_accounts(
    spark: SparkSession, source: str, target: str, *, strict: bool = False
) -> None:
    """Cascade-delete the requested accounts that ``restricted_account_deletes`` reports as deletable.

    An account with an outstanding loan is refused as ``has_debt``, since the cascade would delete the loan too.
    """
    run = RequestRun(spark, source, target, "delete_account", strict)
    catch_up(run)
    accounts_with_debt = (
        run.bank.loans("account_id", where=col("remaining") > 0)
        .select("account_id")
        .distinct()
    )
    outcome = when(col("owes") & (col("outcome") == "deletable"), "has_debt").otherwise(
        col("outcome")
    )
    flagged = flag_matches(
        restricted_account_deletes(spark, run.bank), accounts_with_debt, "owes"
    )
    decisions = flagged.select("account_id", outcome.alias("outcome"))
    receipts = join_aggregate(
        run.open_requests("account_id"), decisions, "account_id"
    ).fillna({"outcome": "missing_value"})
    cascade_delete(
        run, "accounts", run.decide(receipts, "deletable").select("account_id")
    )
    run.commit()
