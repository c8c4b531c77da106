"""Business rules triggered by card movements and transfers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, isnotnull, lit, when

from bankspark.functions.columns import alias_columns
from bankspark.functions.dates import BUSINESS_DATE, truncate_to_day
from bankspark.functions.money import zero_if_null
from bankspark.operators.joins import join_aggregate
from bankspark.operators.posting import post_movements
from bankspark.operators.ranking import latest_per_group
from bankspark.operators.velocity import (
    CARD_DAY_KEYS,
    WITHDRAWAL_LIMIT,
    burst_days,
    deduplicate_burst_days,
    get_adjacent_days,
)
from bankspark.sources.bank import Bank
from bankspark.sources.run import Run
from bankspark.sources.scratch import materialize

POSTINGS = "card_postings"
REFUSALS = "refused_movements"
HANDLED_BURSTS = "handled_withdrawal_bursts"
STATEMENTS = "statement_lines"
UNMATCHED = "unmatched_transfers"
STATEMENT_COLUMNS = ("source_account_id", "ts", "amount", "reference", "description")


def post_card_movements(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Post new movements to their cards in ID order, refusing debits with insufficient funds.

    A refused debit leaves the balance unchanged, so a later, smaller one can still succeed. A
    late-arriving movement is inserted in ID order, and the card's subsequent movements are reposted.
    Returns the outcome and resulting balance of every movement processed so far.
    """
    run = Run(spark, source, target)
    all_movements = run.bank.movements("card_id", "kind", "amount")
    balances = run.bank.cards("balance")
    movements = run.not_yet_in(
        POSTINGS,
        all_movements.filter(run.backlog("card_movements", POSTINGS)),
        "movement_id",
    )
    if has_history := POSTINGS in run.bank.table_names:
        movements = materialize(movements)
        in_replay_range = col("movement_id") > lit(
            movements.agg(F.min("movement_id")).first()[0]
        )
        stale_postings = materialize(
            _overtaken(run.bank, movements).filter(in_replay_range)
        )
        movements = movements.unionByName(
            all_movements.filter(in_replay_range).join(
                stale_postings, "movement_id", "semi"
            )
        )
        reversals = stale_postings.groupBy("card_id").agg(
            F.sum("change").alias("undone")
        )
        balances = balances.join(reversals, "card_id", "left").withColumn(
            "balance", col("balance") - zero_if_null("undone")
        )
    postings = run.record(POSTINGS, post_movements(movements, balances))
    closing_balances = latest_per_group(
        postings.select("card_id", "movement_id", "balance_after"),
        "card_id",
        "movement_id",
    )
    run.merge(
        "cards", materialize(closing_balances), "card_id", balance="balance_after"
    )
    refused = postings.filter(col("outcome").isin("refused", "unknown_card"))
    run.append(
        REFUSALS,
        refused.select("movement_id", "card_id", *alias_columns(reason="outcome")),
    )
    if has_history:
        run.withdraw(POSTINGS, stale_postings.select("movement_id"))
        run.withdraw(REFUSALS, stale_postings.select("movement_id"))
    run.commit()
    return run.bank.table(POSTINGS).select(
        "movement_id", "card_id", "outcome", "balance_after"
    )


def _overtaken(bank: Bank, new_movements: DataFrame) -> DataFrame:
    """Return the postings to replay: those after each known card's earliest new movement."""
    first_ids = (
        new_movements.groupBy("card_id")
        .agg(F.min("movement_id").alias("first_id"))
        .join(bank.cards(), "card_id")
    )
    stale_postings = join_aggregate(
        bank.table(POSTINGS), first_ids, "card_id", "inner"
    ).filter("movement_id > first_id")
    return stale_postings.select("movement_id", "card_id", "change")


def withdrawal_velocity_blocks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    limit: int = WITHDRAWAL_LIMIT,
    calendar_day: bool = False,
) -> DataFrame:
    """Block cards with ``limit`` or more withdrawals in a rolling 24-hour window.

    Returns when each card first reached the limit, its peak 24-hour count, and its first calendar
    day with at least ``limit`` withdrawals. With ``calendar_day``, only cards that have such a day
    are blocked. A previously blocked card is blocked again only for further withdrawals over the
    limit. Incremental runs recount only the days around new withdrawals, however late they arrive.
    """
    run = Run(spark, source, target)
    violations = (
        _refresh_burst_days(run, limit)
        .groupBy("card_id")
        .agg(
            F.min("blocked_at").alias("blocked_at"),
            F.max("peak_count").alias("peak_count"),
            F.min(when(col("day_count") >= limit, col("day"))).alias("first_full_day"),
            F.sum("over_limit").alias("over_limit"),
        )
    )
    if calendar_day:
        violations = violations.filter(isnotnull("first_full_day"))
    blocked = materialize(
        run.bank.cards(*alias_columns(old_status="status")).join(violations, "card_id")
    )
    bursts = run.not_yet_in(
        HANDLED_BURSTS,
        blocked.select("card_id", "over_limit"),
        ["card_id", "over_limit"],
    )
    run.append(HANDLED_BURSTS, bursts)
    run.merge("cards", bursts, "card_id", status=lit("blocked"))
    run.commit()
    return blocked.drop("over_limit")


def _refresh_burst_days(run: Run, limit: int) -> DataFrame:
    """Incrementally update the ``burst_days`` log for this limit and return its deduplicated rows."""
    log_table = f"bursts_of_{limit}_withdrawals"
    is_withdrawal = col("kind") == "withdrawal"
    new_movements = run.unread("card_movements", log_table)
    if new_movements is None:
        return run.record(
            log_table,
            burst_days(run.bank.movements("card_id", "ts", where=is_withdrawal), limit),
        )

    affected_card_days = materialize(
        get_adjacent_days(new_movements.filter(is_withdrawal))
    )
    (days,) = affected_card_days.agg(collect_set("day")).first()
    withdrawals = run.bank.movements(
        "card_id", "ts", where=is_withdrawal & truncate_to_day("ts").isin(days)
    )
    recomputed = burst_days(
        withdrawals.withColumn("day", truncate_to_day("ts")).join(
            affected_card_days, CARD_DAY_KEYS, "semi"
        ),
        limit,
    )
    return deduplicate_burst_days(
        run.bank.table(log_table).union(
            run.record_new(log_table, recomputed, recomputed.columns)
        )
    )


def statement_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Append a statement line for each unprocessed transfer and return all lines.

    Transfers from unknown accounts are logged as unmatched and stay excluded even if that account ID is created later.
    """
    run = Run(spark, source, target)
    bank = run.bank
    in_backlog = run.backlog("transfers", STATEMENTS)
    transfers = run.not_yet_in(
        UNMATCHED, bank.transfers(*STATEMENT_COLUMNS, where=in_backlog), "transfer_id"
    )
    run.append_new(
        STATEMENTS,
        build_statement_lines(bank.accounts("balance"), transfers, as_of),
        "transfer_id",
    )
    unmatched = bank.table("transfers").join(
        bank.accounts().toDF("source_account_id"), "source_account_id", "anti"
    )
    unmatched = (
        unmatched.filter(in_backlog)
        .select("transfer_id", "source_account_id")
        .dropDuplicates(["transfer_id"])
    )
    run.append_new(UNMATCHED, unmatched, "transfer_id")
    run.commit()
    return run.bank.table(STATEMENTS)


def build_statement_lines(
    accounts: DataFrame, transfers: DataFrame, as_of: date
) -> DataFrame:
    """Build statement lines for a batch or stream of transfers, with the source account's stored balance.

    The statement date defaults to ``as_of`` for transfers with a null timestamp.
    """
    outgoing_transfers = transfers.withColumnRenamed("source_account_id", "account_id")
    return outgoing_transfers.join(accounts, "account_id").select(
        "transfer_id",
        "account_id",
        coalesce(truncate_to_day("ts"), lit(as_of)).alias("statement_on"),
        "amount",
        "balance",
        "reference",
        "description",
    )
