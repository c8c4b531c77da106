"""Join and union helpers that handle data skew."""

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from bankspark.session import get_shuffle_partitions
from bankspark.sources.scratch import materialize

TILE_SIZE = 1_000
PAIRS_PER_TASK = 20_000_000


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join an aggregate with one row per key to a DataFrame that may be skewed on that key.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle, but an
    aggregate grouped by the join key would reuse its existing partitioning. Rebalancing it lets
    Spark split the hot key, or broadcast the aggregate if its runtime size is small enough.
    """
    return df.join(aggregate_df.hint("rebalance"), on, how)


def left_join_all(df: DataFrame, on: str, *other_dfs: DataFrame) -> DataFrame:
    """Left join several DataFrames to ``df``. Each must have one row per key to avoid fan-out."""
    return reduce(lambda acc, other_df: acc.join(other_df, on, "left"), other_dfs, df)


def flag_matches(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in ``keys``, which must be distinct."""
    joined_df = df.join(keys.withColumn(flag_col, lit(True)), keys.columns, "left")
    return joined_df.select(*df.columns, isnotnull(flag_col).alias(flag_col))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, on: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Run a salted inner join for keys that have many rows on both sides.

    Such keys have small inputs but huge outputs, which skew detection based on input size misses.
    Each side is salted into buckets of about ``tile_size`` rows, and each bucket is joined to every
    bucket of the other side, so a key's output is distributed across tiles of bounded size.
    """
    keys_df = union_all(
        [left_df.select(on, lit(True).alias("_left")), right_df.select(on)]
    )
    counts_df = keys_df.groupBy(on).agg(
        count("_left").alias("_left"), count_if(isnull("_left")).alias("_right")
    )
    counts_df = materialize(counts_df.filter("_left > 0 AND _right > 0"))
    pair_count = (
        counts_df.agg(F.sum(col("_left").cast("double") * col("_right"))).first()[0]
        or 0
    )
    bucket_counts_df = counts_df.select(
        on,
        *(
            ceil(col(side) / tile_size).alias(f"{side}_bands")
            for side in ("_left", "_right")
        ),
    )

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(bucket_counts_df, on).select(
            *df.columns,
            pmod(xxhash64(*df.columns), col(f"_{side}_bands")).alias(f"_{side}_band"),
            explode(sequence(lit(0), col(f"_{other_side}_bands") - 1)).alias(
                f"_{other_side}_band"
            ),
        )

    join_keys = [on, "_left_band", "_right_band"]
    # An explicit partition count stops Spark from coalescing tiles based on their small input size.
    num_partitions = max(
        get_shuffle_partitions(left_df.sparkSession),
        math.ceil(pair_count / PAIRS_PER_TASK),
    )
    salted_df = salt_and_replicate(left_df, "left", "right").repartition(
        num_partitions, *join_keys
    )
    return salted_df.join(
        salt_and_replicate(right_df, "right", "left").hint("merge"), join_keys
    ).drop(*join_keys[1:])
