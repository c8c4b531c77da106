"""Select the distinct new rows of an incoming batch without a full shuffle.

Only the ids are shuffled to build two fixed-size Bloom filters: one of new ids, and one of duplicate ids
(repeated in the batch or already present). A row whose id matches just one filter is kept or dropped
map-side, which also preserves its order within the partition. The remaining rows are compared exactly, so
false positives increase the shuffle size but never change the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from bankspark.functions.columns import alias_columns
from bankspark.operators.joins import union_all
from bankspark.sources.scratch import materialize

# Maximum number of 64-bit words per Bloom filter. The false positive rate is about 1% at 1.5 million ids.
FILTER_WORDS = 2**18


def deduplicate_new_rows(rows: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return the distinct rows whose key is not in the single-column ``existing_keys``. Null keys never match."""
    (key,), existing_keys = existing_keys.columns, existing_keys.dropna()
    word_idx = pmod(xxhash64(key), lit(FILTER_WORDS)).alias("_word")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )

    all_keys = union_all(
        [
            rows.select(key, lit(False).alias("_known")),
            existing_keys.withColumn("_known", lit(True)),
        ]
    )
    key_flags = all_keys.groupBy(key).agg(
        *alias_columns(_new=~bool_or("_known"), _surplus=count("*") > 1)
    )
    filter_aggs = {
        flag: bit_or(when(col(flag), bitmask).otherwise(0))
        for flag in ("_new", "_surplus")
    }
    bloom_filters = broadcast(
        materialize(
            key_flags.groupBy(word_idx)
            .agg(*alias_columns(**filter_aggs))
            .filter("_new != 0")
        )
    )
    may_be_new, may_be_duplicate = (
        col(flag).bitwiseAND(bitmask) == bitmask for flag in filter_aggs
    )

    def filter_candidates(df: DataFrame, ambiguous: bool) -> DataFrame:
        joined_df = df.select("*", word_idx).join(bloom_filters, "_word")
        return joined_df.filter(may_be_new & (may_be_duplicate == ambiguous)).select(
            df.columns
        )

    verified_df = (
        filter_candidates(rows, ambiguous=True)
        .distinct()
        .join(filter_candidates(existing_keys, ambiguous=True), key, "anti")
    )
    return filter_candidates(rows, ambiguous=False).unionByName(verified_df)
