"""Apply maintenance rules to warehouse tables. Shared by the standalone jobs and the schedules."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bankspark.operators.changes import StatusRule, apply_rules
from bankspark.plans.maintenance import policies
from bankspark.sources.run import Run, Transform


def update_statuses(
    run: Run, table: str, *rules: StatusRule, prepare: Transform = lambda df: df
) -> DataFrame:
    """Apply status rules to a table at the next commit; ``prepare`` adds any columns the rules require.

    Returns all rows with ``old_status``, ``new_status`` and a flag per rule. Duplicate feed rows get the
    same update and remain exact duplicates, which avoids a shuffle to deduplicate the table.
    """

    def with_rules_applied(df: DataFrame) -> DataFrame:
        return apply_rules(prepare(df), *rules)

    run.rewrite(
        table,
        affected=lambda df: with_rules_applied(df).filter(
            ~col("status").eqNullSafe(col("old_status"))
        ),
        change=lambda df: with_rules_applied(df).select(df.columns),
    )
    return with_rules_applied(run.bank.table(table)).withColumnRenamed(
        "status", "new_status"
    )


def update_card_statuses(run: Run, day: date) -> DataFrame:
    """Apply the daily card rules to the cards table using ``update_statuses``."""
    return update_statuses(
        run,
        "cards",
        *policies.daily_card_rules(day),
        prepare=partial(policies.with_overdue_fees, run.bank)
    )


def purge_history(run: Run, day: date) -> DataFrame:
    """Delete stale payment history entries at the next commit and return them."""
    is_stale = policies.is_stale_history(day)
    run.rewrite(
        "row_changes",
        affected=lambda df: df.filter(is_stale),
        change=lambda df: df.filter(~is_stale),
    )
    purged_df = run.bank.table("row_changes").filter(is_stale)
    run.retire("row_changes", purged_df.select("change_id"))
    return purged_df
