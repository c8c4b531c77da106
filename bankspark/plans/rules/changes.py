"""Helpers for selecting the changes to apply from the row change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from bankspark.operators.ranking import latest_per_group
from bankspark.sources.bank import Bank


def get_latest_changes(
    bank: Bank, entity: str, key: str, *columns: str, where: Column | None = None
) -> DataFrame:
    """Return the ``change_id`` and ``columns`` of the entity's latest change matching ``where``, per ``key``.

    Rules that overwrite a value select the latest changes from the full feed, then apply only the
    unprocessed ones. This prevents a late-arriving change from overwriting a newer one.
    """
    changes = bank.table("row_changes").filter(
        (col("entity") == entity) & isnotnull(key)
    )
    changes = changes if where is None else changes.filter(where)
    return latest_per_group(
        changes.select(key, "change_id", *columns), key, "change_id"
    )


def has_changed(attribute: str) -> Column:
    """Check that the attribute's old and new values are both non-null and differ."""
    return col(f"old_{attribute}") != col(f"new_{attribute}")
