"""Post card movements in order, refusing debits with insufficient funds.

This is not a running sum, because each refusal affects every later decision. Each card's movements
are grouped into blocks of bounded size, and each block is folded inside the JVM using integer cents.

A card's blocks are posted in parallel once their opening balances are known. To compute those, each
block is first reduced, in parallel, to its net change and the minimum opening balance that avoids
any refusal. The balance is then propagated from block to block: if it meets that minimum, the net
change is applied directly; otherwise the block's movements are replayed. Propagation runs in passes
of bounded size, so a failed task recomputes only its own pass.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    try_add,
    when,
)

from bankspark.functions.columns import first_matching_label, alias_columns
from bankspark.functions.folds import running_fold
from bankspark.functions.money import to_integer_cents, from_integer_cents
from bankspark.model.constraints import CREDIT_KINDS, DEBIT_KINDS
from bankspark.operators.joins import union_all
from bankspark.operators.ordered import BLOCK_COL, OrderedGroups
from bankspark.sources.scratch import materialize, new_scratch_path

# One propagation pass can replay about this many movements per card, and skip
# LOOK_AHEAD times as many using block summaries.
ROWS_PER_PASS = 4_000_000
LOOK_AHEAD = 500

# A movement's ``kind_no`` is the 1-based index of its kind in this list, or null for any other kind.
_KINDS = [*DEBIT_KINDS, *CREDIT_KINDS]


def post_movements(
    movements_df: DataFrame,
    balances_df: DataFrame,
    leg_rows: int = ROWS_PER_PASS,
    *,
    with_amounts: bool = False,
) -> DataFrame:
    """Post distinct ``movement_id, card_id, kind, amount`` rows to ``card_id, balance`` rows.

    Returns each movement's ``outcome`` (posted, refused, ignored or unknown_card), its ``change``
    to the balance and the resulting ``balance_after``. ``with_amounts`` also includes its
    ``kind`` and ``amount``, which are null if the kind is neither a debit nor a credit.
    """
    is_debit = col("kind").isin(*DEBIT_KINDS)
    is_credit = col("kind").isin(*CREDIT_KINDS)
    cents = to_integer_cents("amount")
    encoded_df = movements_df.select(
        "card_id",
        "movement_id",
        when(is_debit | is_credit, array_position(lit(_KINDS), col("kind")))
        .cast("tinyint")
        .alias("kind_no"),
        when(is_debit, -cents).when(is_credit, cents).otherwise(0).alias("cents"),
    )
    groups = OrderedGroups.of(encoded_df, "card_id", "movement_id")
    blocks = _collect_blocks(groups)
    opening_df = balances_df.select(
        "card_id", lit(0).alias(BLOCK_COL), to_integer_cents("balance").alias("opening")
    )
    if groups.last_block:
        blocks = materialize(_with_required_balance(blocks))
        start_balances_df = opening_df.join(
            blocks.filter(col(BLOCK_COL) == 1).select("card_id"), "card_id", "semi"
        )
        blocks_per_pass = max(1, leg_rows // groups.block_rows)
        opening_df = opening_df.unionByName(
            _propagate_opening_balances(
                blocks, start_balances_df, groups.last_block, blocks_per_pass
            )
        )

    ledger_df = blocks.join(opening_df, ["card_id", BLOCK_COL], "left")
    ledger_df = ledger_df.withColumn(
        "before",
        running_fold(arrays_zip("kind_no", "cents"), col("opening"), _apply_movement),
    )
    ledger_df = ledger_df.select(
        "card_id", inline(arrays_zip("movement_id", "kind_no", "cents", "before"))
    )
    balance_before = col("before")
    is_debit_entry = _is_debit(col("kind_no"))
    outcome = first_matching_label(
        unknown_card=balance_before.isNull(),
        ignored=isnull("kind_no"),
        refused=is_debit_entry & (balance_before + col("cents") < 0),
        otherwise="posted",
    )
    change = when(outcome == "posted", col("cents")).otherwise(0)
    amount = from_integer_cents(
        when(is_debit_entry, -col("cents")).when(~is_debit_entry, col("cents"))
    )
    detail_cols = alias_columns(
        kind=element_at(lit(_KINDS), col("kind_no").cast("int")), amount=amount
    )
    return ledger_df.filter(isnotnull("movement_id")).select(
        "movement_id",
        "card_id",
        *(detail_cols if with_amounts else []),
        *alias_columns(
            outcome=outcome,
            change=from_integer_cents(change),
            balance_after=from_integer_cents(balance_before + change),
        ),
    )


def _is_debit(kind_no: Column) -> Column:
    return kind_no <= len(DEBIT_KINDS)


def _apply_movement(balance: Column, step: Column) -> Column:
    new_balance = balance + step["cents"]
    return when(_is_debit(step["kind_no"]) & (new_balance < 0), balance).otherwise(
        new_balance
    )


def _collect_blocks(groups: OrderedGroups) -> DataFrame:
    """Return one row per block, with an ordered array for each movement column."""
    sorted_movements = sort_array(
        collect_list(struct("movement_id", "kind_no", "cents"))
    ).alias("steps")
    blocks = (
        groups.blocked.repartition(groups.partitions, "card_id", BLOCK_COL)
        .groupBy("card_id", BLOCK_COL)
        .agg(sorted_movements)
    )
    return blocks.select(
        "card_id", BLOCK_COL, "steps.movement_id", "steps.kind_no", "steps.cents"
    )


def _with_required_balance(blocks: DataFrame) -> DataFrame:
    """Add each block's ``net`` change assuming no refusals (null on overflow) and the balance ``needed`` for that.

    Both are null for a card's first block: most cards have only one, and propagation can always replay it.
    """

    def accumulate(acc: Column, step: Column) -> Column:
        net_change = try_add(acc["net"], step["cents"])
        required_balance = greatest(
            acc["needed"], when(_is_debit(step["kind_no"]), -net_change)
        )
        return struct(*alias_columns(net=net_change, needed=required_balance))

    initial_value = struct(
        *alias_columns(net=lit(0).cast("bigint"), needed=lit(-(2**63)))
    )
    summary = when(
        col(BLOCK_COL) > 0,
        aggregate(arrays_zip("kind_no", "cents"), initial_value, accumulate),
    )
    return blocks.select("*", inline(array(summary)))


def _propagate_opening_balances(
    blocks: DataFrame,
    start_balances_df: DataFrame,
    last_block: int,
    blocks_per_pass: int,
) -> DataFrame:
    """Compute the ``opening`` balance of every block after those in ``start_balances_df``."""
    reader = blocks.sparkSession.read.schema(start_balances_df.schema)
    scratch_path = new_scratch_path(blocks.sparkSession)
    min_start, max_start = 0, 0
    for pass_index in itertools.count():

        def get_blocks_in_range(min_offset: int, max_offset: int) -> DataFrame:
            candidates_df = blocks.filter(
                col(BLOCK_COL).between(min_start + min_offset, max_start + max_offset)
            ).drop("movement_id")
            joined_df = candidates_df.join(
                start_balances_df.withColumnRenamed(BLOCK_COL, "start"), "card_id"
            )
            return joined_df.filter(
                (col(BLOCK_COL) - col("start")).between(min_offset, max_offset)
            )

        lookahead_df = get_blocks_in_range(
            blocks_per_pass, blocks_per_pass * LOOK_AHEAD
        ).drop("kind_no", "cents")
        _compute_closing_balances(
            union_all([get_blocks_in_range(0, blocks_per_pass - 1), lookahead_df])
        ).write.parquet(f"{scratch_path}/{pass_index}")
        if min_start + blocks_per_pass >= last_block:
            break
        balances_by_card = reader.parquet(f"{scratch_path}/{pass_index}").groupBy(
            "card_id"
        )
        start_balances_df = balances_by_card.agg(
            F.max(BLOCK_COL).alias(BLOCK_COL),
            max_by("opening", BLOCK_COL).alias("opening"),
        )
        min_start, max_start = start_balances_df.agg(
            F.min(BLOCK_COL), F.max(BLOCK_COL)
        ).first()
        if min_start is None or min_start >= last_block:
            break
    return reader.option("recursiveFileLookup", True).parquet(scratch_path)


def _compute_closing_balances(blocks: DataFrame) -> DataFrame:
    """Compute each block's closing balance, stopping at a block that needs replaying but has only a summary."""

    def apply_block(balance: Column, block: Column) -> Column:
        movements = arrays_zip(
            *alias_columns(kind_no=block["kind_no"], cents=block["cents"])
        )
        fast_path_balance = when(balance >= block["needed"], balance + block["net"])
        return coalesce(
            fast_path_balance, aggregate(movements, balance, _apply_movement)
        )

    sorted_blocks = sort_array(
        collect_list(struct(BLOCK_COL, "net", "needed", "kind_no", "cents"))
    )
    card_blocks_df = blocks.groupBy("card_id", "start", "opening").agg(
        sorted_blocks.alias("blocks")
    )
    balances = posexplode(running_fold("blocks", col("opening"), apply_block)).alias(
        "crossed", "balance"
    )
    closing_df = card_blocks_df.select("card_id", "start", balances).filter(
        "crossed > 0 AND balance IS NOT NULL"
    )
    return closing_df.selectExpr(
        "card_id", f"start + crossed AS {BLOCK_COL}", "balance AS opening"
    )
