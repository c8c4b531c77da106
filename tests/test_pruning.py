"""Tests for the ID range filters used for data skipping."""

import pytest

from bankspark.sources.pruning import ID_BUCKET_BITS, build_id_range_filter
from tests.support import make_df, values

ID_RUN_SIZE = 1 << ID_BUCKET_BITS


def test_ids_are_scanned_once_regardless_of_bucket_count(spark):
    rows_read = spark.sparkContext.accumulator(0)
    ids_rdd = spark.sparkContext.parallelize(
        range(0, 40 * ID_RUN_SIZE, ID_RUN_SIZE), 2
    ).map(lambda n: rows_read.add(1) or (n,))
    range_filter = build_id_range_filter(
        "id", spark.createDataFrame(ids_rdd, "id long"), 4
    )
    assert rows_read.value == 40
    excluded_df = spark.range(1, 41 * ID_RUN_SIZE, ID_RUN_SIZE).filter(~range_filter)
    assert values(excluded_df, "id") == [
        bucket * ID_RUN_SIZE + 1 for bucket in (15, 31, 39, 40)
    ]


@pytest.mark.parametrize(
    ("ids", "kept"),
    [
        ([None], []),
        ([3, 3, None, 5, 9 * ID_RUN_SIZE], [3, 4, 5, 9 * ID_RUN_SIZE]),
        (
            [-(2**63), -1, 5, 2**63 - 1],
            [-(2**63), -2, -1, 5, 9 * ID_RUN_SIZE, 2**63 - 1],
        ),
    ],
)
def test_range_filter_handles_null_duplicate_and_extreme_ids(spark, ids, kept):
    range_filter = build_id_range_filter(
        "id", make_df(spark, "id long", list(zip(ids))), 2
    )
    df = make_df(
        spark,
        "id long",
        list(zip([None, -(2**63), -2, -1, 3, 4, 5, 9 * ID_RUN_SIZE, 2**63 - 1])),
    )
    assert values(df.filter(range_filter), "id") == kept
