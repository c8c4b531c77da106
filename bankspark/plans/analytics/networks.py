"""Connected components of the account and customer graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from bankspark.functions.columns import status_is
from bankspark.functions.text import normalize_text
from bankspark.model.constraints import IDENTITY_COLUMNS
from bankspark.operators.components import summarize_components
from bankspark.operators.joins import join_aggregate
from bankspark.sources.bank import Bank, Source


def transfer_networks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's component in the undirected transfer graph: its minimum id, size and blocked count."""
    bank = Bank.open(spark, source)
    endpoints = ["source_account_id", "target_account_id"]
    edges = (
        bank.table("transfers")
        .select(endpoints)
        .filter("source_account_id != target_account_id")
    )
    for endpoint in endpoints:
        edges = edges.join(bank.accounts().toDF(endpoint), endpoint, "semi")
    return summarize_components(
        bank.accounts("status"),
        "account_id",
        edges,
        network_id=F.min("account_id"),
        network_size=count("*"),
        blocked_accounts=count_if(status_is("blocked")),
    )


def duplicate_customer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group customers that share an identity number or email, and assign each group a survivor id for merging.

    Records that share a value are linked to the one with the lowest id rather than pairwise, so
    even a very common value produces at most one edge per record. Blank values are ignored.
    """
    bank = Bank.open(spark, source)
    identities = (
        bank.table("customers")
        .unpivot(
            "customer_id",
            [normalize_text(column).alias(column) for column in IDENTITY_COLUMNS],
            "kind",
            "value",
        )
        .filter(col("value") != "")
    )
    duplicate_values = (
        identities.groupBy("kind", "value")
        .agg(F.min("customer_id").alias("first_id"), count("*").alias("records"))
        .filter(col("records") > 1)
    )
    edges = join_aggregate(
        identities, duplicate_values, ["kind", "value"], "inner"
    ).filter("customer_id != first_id")
    return summarize_components(
        bank.customers(),
        "customer_id",
        edges.select("customer_id", "first_id"),
        survivor_id=F.min("customer_id"),
        group_size=count("*"),
    )
