"""Id range filters for data skipping when a small batch references a large table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, length, shiftright, when

# Loaded tables co-locate rows whose ids differ only in this many low-order bits.
ID_BUCKET_BITS = 16

MAX_RANGES = 256


def build_id_range_filter(
    key: str, ids_df: DataFrame, max_ranges: int | None = None
) -> Column:
    """Build a predicate on ``key`` that covers all ids in a single-column DataFrame and lets scans skip other buckets.

    The predicate has one range per id bucket, or wider ranges if the bucket count exceeds ``max_ranges``
    (default ``MAX_RANGES``).
    """
    ids_df = ids_df.toDF("id").dropna()
    max_ranges = max_ranges or MAX_RANGES
    buckets_df = ids_df.groupBy(shiftright("id", ID_BUCKET_BITS)).agg(
        F.min("id").alias("low"), F.max("id").alias("high")
    )
    range_width = expr(
        f"(CAST(max(high) AS decimal(20, 0)) - min(low)) DIV {max_ranges}"
    )
    range_bits = when(count("*") > max_ranges, length(F.bin(range_width))).otherwise(
        ID_BUCKET_BITS
    )
    # Both uses of buckets_df reuse the same shuffle, so the ids are scanned only once.
    grouped_buckets = buckets_df.withColumn(
        "bits", buckets_df.agg(range_bits).scalar()
    ).groupBy(expr("shiftright(low, bits)"))
    ranges = grouped_buckets.agg(F.min("low"), F.max("high")).collect()
    return expr(
        " OR ".join(f"{key} >= {low} AND {key} <= {high}" for _, low, high in ranges)
        or "false"
    )
