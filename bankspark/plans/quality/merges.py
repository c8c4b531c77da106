"""Merge duplicate customer records."""

from pyspark.sql import DataFrame, SparkSession

from bankspark.functions.columns import alias_columns
from bankspark.plans.analytics.networks import duplicate_customer_groups
from bankspark.plans.cascades import MERGED_ROWS, cascade_merge
from bankspark.plans.late_rows import catch_up
from bankspark.sources.run import Run
from bankspark.sources.scratch import materialize


def merge_duplicate_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge each group from ``duplicate_customer_groups`` into the record with the lowest id.

    The surviving record keeps its own values. The duplicates are deleted, and their accounts, cards,
    fees and payments are reassigned to the survivor in the same commit, as are payments that arrived
    after an earlier merge. Returns all rows deleted or reassigned so far.
    """
    run = Run(spark, source, target)
    catch_up(run)
    duplicates = duplicate_customer_groups(spark, run.bank).filter(
        "customer_id != survivor_id"
    )
    id_mapping = materialize(
        duplicates.select(*alias_columns(old_id="customer_id", new_id="survivor_id"))
    )
    cascade_merge(run, "customers", id_mapping)
    run.commit()
    return run.bank.table(MERGED_ROWS).withColumnsRenamed(
        {"old_id": "old_customer_id", "new_id": "survivor_id"}
    )
