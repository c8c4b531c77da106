"""Tests that incoming batches are deduplicated against stored IDs, shuffling only candidate duplicates."""

import pytest
from pyspark.sql import DataFrameWriter

from bankspark.operators import arrivals
from bankspark.session import session_settings
from bankspark.sources.run import Run, read_feeds
from tests.support import (
    table_to_multiset,
    make_df,
    collect_shuffle_metrics,
    read_table_values,
    write_extracts,
)


@pytest.mark.parametrize("words", [1, 16, arrivals.FILTER_WORDS])
def test_deduplication_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(arrivals, "FILTER_WORDS", words)
    unique_rows = [(row_id, "a") for row_id in range(-200, 200)]
    incoming_df = make_df(
        spark,
        "id long, note string",
        unique_rows + unique_rows[::7] + [(3, "b"), (4, "b"), (None, "a"), (None, "a")],
    )
    existing_ids_df = make_df(
        spark, "id long", [(row_id,) for row_id in [*range(0, 400, 3), 3, None]]
    )
    expected = {
        (row_id, "a") for row_id in range(-200, 200) if row_id < 0 or row_id % 3
    } | {(4, "b"), (None, "a")}
    assert table_to_multiset(
        arrivals.deduplicate_new_rows(incoming_df, existing_ids_df).toArrow()
    ) == dict.fromkeys(expected, 1)


def test_ingestion_shuffles_only_duplicated_new_rows(
    spark, tmp_path, target, monkeypatch
):
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_shuffles_and_write(
        writer: DataFrameWriter, path: str, **options
    ) -> None:
        shuffles.extend(collect_shuffle_metrics(writer._df))
        original_write(writer, path, **options)

    def ingest_and_count_shuffled_rows(batch_name: str, payment_ids: list[int]) -> int:
        shuffles.clear()
        source_dir = write_extracts(
            tmp_path / batch_name,
            payments=[{"payment_id": payment_id} for payment_id in payment_ids],
        )
        Run(spark, source_dir, target, with_feeds=False).take_in(
            batch_name, {"payments": read_feeds(spark, source_dir)["payments"]}
        )
        return sum(shuffle.rows for shuffle in shuffles if "amount" in shuffle.columns)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert ingest_and_count_shuffled_rows("may", [*range(60), 5]) == 1
        assert (
            ingest_and_count_shuffled_rows("june", [*range(40, 100), 50, 70, 80]) == 2
        )
        assert ingest_and_count_shuffled_rows("may", [*range(60), 5]) == 0
    assert read_table_values(spark, target, "payments", "payment_id") == list(
        range(100)
    )
