"""Apply a mixed change feed to cards and fees in ``change_id`` order.

Each change overwrites a value, so the last write wins. Its effect is represented as a struct of
``change_id, is_new, value``, whose maximum is the latest write. This lets the feed be replayed with
aggregations and joins instead of sequential processing per key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from bankspark.functions.columns import ColumnOrName, is_true, alias_columns
from bankspark.functions.pricing import banded_price, apply_discount
from bankspark.operators.joins import join_aggregate, left_join_all, union_all
from bankspark.plans.rules.changes import has_changed
from bankspark.plans.rules.statuses import CASCADING_STATUSES
from bankspark.sources.bank import Bank
from bankspark.sources.run import Run
from bankspark.sources.scratch import materialize

APPLIED_CHANGES = "applied_changes"

# A late-arriving discount change may precede every update to a fee's base amount, so keep the original.
ORIGINAL_FEE_BASES = "fee_bases_before_changes"

_ENTITY_KEYS = {
    "account": "account_id",
    "card": "card_id",
    "fee": "fee_id",
    "card_type": "code",
    "discount": "code",
}
_CHANGE_IMAGE_COLUMNS = (
    "new_status",
    "old_amount",
    "new_amount",
    "old_rate",
    "new_rate",
)
_FEE_VALUE_COLUMNS = ("status", "base_amount", "total_amount")


def apply_change_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply card, fee, account, product and discount changes, and return all cards and fees.

    Changes apply in ``change_id`` order, even if they arrive late. Card and fee changes set values
    directly. A blocked, closed or inactive account status cascades to the account's cards. A new
    balance, product rate or discount rate reprices the fees of the affected cards. A value is
    written only if the change that determines it is new, so reruns never revert other updates.
    """
    run = Run(spark, source, target)
    changes = _get_all_changes(run)
    cards = materialize(_get_card_effects(run.bank, changes))
    fees = materialize(_compute_final_fees(run.bank, changes, cards))

    run.merge(
        "cards",
        cards.filter("status_effect.is_new"),
        "card_id",
        status="status_effect.value",
    )
    run.merge(
        "fees",
        fees.filter("changed"),
        "fee_id",
        **{column: column for column in _FEE_VALUE_COLUMNS},
    )
    run.append_new(
        ORIGINAL_FEE_BASES,
        fees.filter("rebased").select("fee_id", "first_base"),
        "fee_id",
    )
    run.commit()

    status = _apply_effect("status_effect", "status")
    return union_all(
        [
            cards.select(
                alias_columns(table_name=lit("cards"), row_id="card_id", status=status)
            ),
            fees.select(
                *alias_columns(table_name=lit("fees"), row_id="fee_id"),
                *_FEE_VALUE_COLUMNS,
            ),
        ]
    )


def _get_all_changes(run: Run) -> DataFrame:
    columns = ["entity", *dict.fromkeys(_ENTITY_KEYS.values()), *_CHANGE_IMAGE_COLUMNS]
    feed = run.bank.rows(
        "row_changes", *columns, where=col("entity").isin(*_ENTITY_KEYS)
    )
    changes = run.record_new(APPLIED_CHANGES, feed, "change_id").withColumn(
        "is_new", lit(True)
    )
    if APPLIED_CHANGES not in run.bank.table_names:
        return changes
    return changes.unionByName(
        run.bank.table(APPLIED_CHANGES).withColumn("is_new", lit(False))
    )


def _of(changes: DataFrame, entity: str) -> DataFrame:
    return changes.filter(col("entity") == entity)


def _latest_effect(value_col: str, where: Column | None = None) -> Column:
    """Aggregate to the effect of the latest change matching ``where`` (default: ``value_col`` is not null)."""
    effect = struct("change_id", "is_new", col(value_col).alias("value"))
    return F.max(when(isnotnull(value_col) if where is None else where, effect))


def _aggregate_effects(changes: DataFrame, entity: str, **effects: Column) -> DataFrame:
    return (
        _of(changes, entity)
        .groupBy(_ENTITY_KEYS[entity])
        .agg(*alias_columns(**effects))
    )


def _apply_effect(effect_col: str, current_col: str) -> Column:
    return when(col(f"{effect_col}.is_new"), col(f"{effect_col}.value")).otherwise(
        col(current_col)
    )


def _get_card_effects(bank: Bank, changes: DataFrame) -> DataFrame:
    """Return the latest status, ``balance``, ``product`` and ``discount`` effects for each card."""
    cascade = _latest_effect("new_status", col("new_status").isin(*CASCADING_STATUSES))
    accounts = _aggregate_effects(
        changes,
        "account",
        cascade=cascade,
        balance=_latest_effect("new_amount", has_changed("amount")),
    )
    products = _aggregate_effects(
        changes, "card_type", product=_latest_effect("new_rate", has_changed("rate"))
    ).toDF("card_type", "product")
    card_discounts = bank.cards(explode("discount_periods.discount_code").alias("code"))
    discounts = join_aggregate(
        card_discounts,
        _aggregate_effects(changes, "discount", discount=_latest_effect("new_rate")),
        "code",
        "inner",
    )
    cards = left_join_all(
        bank.cards("account_id", "card_type", "status", "opening_amount"),
        "card_id",
        _aggregate_effects(changes, "card", update=_latest_effect("new_status")),
        discounts.groupBy("card_id").agg(F.max("discount").alias("discount")),
    )
    cards = join_aggregate(
        join_aggregate(cards, accounts, "account_id"), products, "card_type"
    )
    cards = cards.withColumn("status_effect", greatest("update", "cascade"))
    return cards.drop("account_id", "card_type", "update", "cascade")


def _compute_final_fees(bank: Bank, changes: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each fee's final values, original base (``first_base``), and ``changed`` and ``rebased`` flags."""
    fees = bank.fees("card_id", "band_code", "discount_code", *_FEE_VALUE_COLUMNS)
    fees = fees.join(cards.drop("status", "status_effect"), "card_id", "left")
    pre_discount_changes = _of(changes, "fee").join(
        fees.select("fee_id", "discount"), "fee_id"
    )
    pre_discount_changes = pre_discount_changes.filter("change_id < discount.change_id")
    empty_bases = bank.fees(*alias_columns(first_base="base_amount")).limit(0)
    fees = left_join_all(
        fees,
        "fee_id",
        _aggregate_effects(
            changes,
            "fee",
            status_effect=_latest_effect("new_status"),
            base_effect=_latest_effect("new_amount"),
        ),
        _aggregate_effects(
            pre_discount_changes, "fee", base_then=_latest_effect("new_amount")
        ),
        (
            bank.table(ORIGINAL_FEE_BASES)
            if ORIGINAL_FEE_BASES in bank.table_names
            else empty_bases
        ),
    )
    fees = fees.join(bank.codes("band", band_rate="rate"), "band_code", "left")
    fees = fees.join(
        bank.codes("discount", discount_rate="rate"), "discount_code", "left"
    )
    fees = fees.withColumn("first_base", coalesce("first_base", "base_amount"))
    fees = fees.withColumn("total_effect", _latest_pricing_effect())

    effects = dict(
        zip(_FEE_VALUE_COLUMNS, ("status_effect", "base_effect", "total_effect"))
    )
    final_values = alias_columns(
        **{
            column: _apply_effect(effect_col, column)
            for column, effect_col in effects.items()
        }
    )
    flags = alias_columns(
        changed=struct(*final_values) != struct(*_FEE_VALUE_COLUMNS),
        rebased=isnotnull("base_effect"),
    )
    return fees.select("fee_id", *final_values, "first_base", *flags)


def _latest_pricing_effect() -> Column:
    """Return the latest balance, product or discount effect on a fee's total.

    A balance change applies only if the fee has both a band rate and a discount rate.
    """

    def build_price_effect(
        effect_col: str, price: Column, is_new: ColumnOrName
    ) -> Column:
        return when(
            price.isNotNull(),
            struct(
                *alias_columns(
                    change_id=f"{effect_col}.change_id", is_new=is_new, value=price
                )
            ),
        )

    base_at_discount = coalesce("base_then.value", "first_base")
    either_is_new = is_true(expr("discount.is_new OR base_then.is_new"))
    return greatest(
        build_price_effect(
            "balance",
            banded_price("balance.value", "band_rate", "discount_rate"),
            "balance.is_new",
        ),
        build_price_effect(
            "product",
            apply_discount("opening_amount", "product.value"),
            "product.is_new",
        ),
        build_price_effect(
            "discount",
            apply_discount(base_at_discount, "discount.value"),
            either_is_new,
        ),
    )
