"""Approximate aggregates over card movements, using mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from bankspark.functions.columns import alias_columns
from bankspark.functions.dates import truncate_to_month
from bankspark.functions.money import to_integer_cents, from_integer_cents
from bankspark.sources.bank import Bank, Source

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14

# A KLL sketch of this size has a rank error below 0.1% and is exact for smaller groups.
QUANTILE_SKETCH_SIZE = 4_096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_cards_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct active cards and cardholders per card type and month.

    Movements are deduplicated to one row per card and month before the join with cards.
    """
    bank = Bank.open(spark, source)
    return (
        bank.table("card_movements")
        .select("card_id", truncate_to_month("ts").alias("month_start"))
        .distinct()
        .join(bank.cards("card_type", "customer_id"), "card_id")
        .groupBy("card_type", "month_start")
        .agg(
            *alias_columns(
                card_estimate=_estimate_distinct_count("card_id"),
                customer_estimate=_estimate_distinct_count("customer_id"),
            )
        )
    )


def _estimate_distinct_count(column: str) -> Column:
    """Estimate the distinct count with an HLL sketch, unioned with itself so the result is independent of row order."""
    sketch = hll_sketch_agg(column, DISTINCT_PRECISION)
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approx_movement_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of amounts per card type and kind; each is an observed value."""
    bank = Bank.open(spark, source)
    sketch = kll_sketch_agg_bigint(to_integer_cents("amount"), QUANTILE_SKETCH_SIZE)
    quantiles = [
        from_integer_cents(kll_sketch_get_quantile_bigint("sketch", lit(rank))).alias(
            name
        )
        for name, rank in QUANTILES.items()
    ]
    return (
        bank.movements("card_id", "kind", "amount")
        .join(bank.cards("card_type"), "card_id")
        .groupBy("card_type", "kind")
        .agg(count("*").alias("movement_count"), sketch.alias("sketch"))
        .select("card_type", "kind", "movement_count", *quantiles)
    )
