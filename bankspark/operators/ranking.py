"""Top-k and latest-row selection. Each task reduces its rows locally before the shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from bankspark.functions.columns import ColumnOrName


def top_k(df: DataFrame, k: int, *order: ColumnOrName) -> DataFrame:
    """Return the first ``k`` rows by ascending sort keys, with a 1-based rank in ``place``."""
    entry = struct(struct(*order).alias("order"), struct(*df.columns).alias("row"))
    entries_df = (
        df.orderBy(*order)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return entries_df.select(posexplode("entries")).select(
        (col("pos") + 1).alias("place"), "col.row.*"
    )


def top_k_per_group(
    df: DataFrame, keys: str | list[str], k: int, *order: ColumnOrName
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def latest_per_group(df: DataFrame, keys: str | list[str], order: str) -> DataFrame:
    """Return the row with the greatest ``order`` in each group. Duplicate rows don't affect the result."""
    keys = [keys] if isinstance(keys, str) else keys
    value_cols = [column for column in df.columns if column not in keys]
    return df.groupBy(keys).agg(
        *[max_by(column, order).alias(column) for column in value_cols]
    )
