"""Tests that micro-batches use bucket and partition pruning when reading large tables and stream history."""

import re
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from bankspark import streaming
from bankspark.session import session_settings
from bankspark.sources.buckets import BUCKET_BYTES_SETTING, BucketedCopy
from bankspark.sources.external import ExternalTables
from bankspark.streaming.history import (
    ID_RANGE_BITS,
    RANGES_PER_BATCH,
    HistoryTable,
    with_id_ranges,
)
from bankspark.streaming.tables import BatchLog
from tests.support import make_arrow_table, make_df, get_physical_plan, values
from tests.test_streams import copy_extracts_with_empty_feed

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def catalog(spark):
    with ExternalTables(spark) as tables:
        yield tables


def corrupt_files(directories) -> None:
    """Deliberately corrupt the Parquet files in the given directories so that any read of them fails."""
    for file in [
        file for directory in directories for file in directory.glob("*.parquet")
    ]:
        file.write_text("not Parquet")


def get_operators_between_scan_and_join(plan: str) -> str:
    """Return the plan operators between a bucketed table scan and its downstream join."""
    return re.split(r"\w+Join", plan.partition("Bucketed: true")[0])[-1]


@pytest.mark.parametrize("partitions", ["3", "40"])
def test_sparse_key_lookup_prunes_buckets_without_shuffling_table(
    spark, catalog, tmp_path, partitions
):
    table_dir = tmp_path / "table"
    copy_dir = tmp_path / "a copy"
    spark.range(20_000).selectExpr("id", "-id AS value").coalesce(1).write.parquet(
        str(table_dir)
    )
    ids = [5, 5, 7_777, 19_999, 50_000, None]
    bucketed_copy = BucketedCopy(catalog, str(copy_dir), "id bigint, value bigint")
    keys_df = make_df(spark, "n long", list(zip(ids)))
    settings = {
        **NO_BROADCAST_CONF,
        BUCKET_BYTES_SETTING: "8000",
        "spark.sql.shuffle.partitions": partitions,
    }
    with session_settings(spark, settings):
        bucketed_copy.rows_for([str(table_dir)], keys_df)
        buckets = list(copy_dir.glob("*/bucket=*"))
        required_buckets = {
            f"bucket={row[0]}"
            for row in keys_df.dropna()
            .selectExpr(f"pmod(hash(n), {len(buckets)})")
            .collect()
        }
        corrupt_files(
            bucket for bucket in buckets if bucket.name not in required_buckets
        )

        result_df = bucketed_copy.rows_for([str(table_dir)], keys_df)
        assert values(result_df, "id", "value") == [
            (5, -5),
            (7_777, -7_777),
            (19_999, -19_999),
        ]
    assert len(buckets) >= 20 and "Bucketed: true" in get_physical_plan(result_df)
    assert "Exchange" not in get_operators_between_scan_and_join(
        get_physical_plan(result_df)
    )


def test_statement_stream_picks_up_account_updates_and_cleans_up_catalog(
    spark, extracts, tmp_path, target, monkeypatch
):
    feed_dir = copy_extracts_with_empty_feed(
        extracts(accounts=[{"balance": 5}]), "transfers", tmp_path / "source"
    )
    plans = []
    session = spark.newSession()
    original_append = BatchLog.append
    monkeypatch.setattr(
        BatchLog,
        "append",
        lambda log, df, batch_id: plans.append(get_physical_plan(df))
        or original_append(log, df, batch_id),
    )

    def process_transfer(transfer_id: int) -> tuple:
        pq.write_table(
            make_arrow_table("transfers", [{"transfer_id": transfer_id}]),
            feed_dir / f"{transfer_id}.parquet",
        )
        with session_settings(session, NO_BROADCAST_CONF):
            lines_df = streaming.stream_statement_lines(
                session, str(feed_dir.parent), target
            )
        return values(lines_df, "balance"), len(
            list(Path(target).glob("statements/accounts/[!_]*"))
        )

    assert process_transfer(1) == ([5], 1)
    assert process_transfer(2) == ([5, 5], 1)
    pq.write_table(
        make_arrow_table("accounts", [{"balance": 8}]),
        feed_dir.parent / "accounts.parquet",
    )
    assert process_transfer(3) == ([5, 5, 8], 2)
    assert all(
        "Bucketed: true" in plan
        and "Exchange" not in get_operators_between_scan_and_join(plan)
        for plan in plans
    )
    assert session.sql("SHOW TABLES LIKE 'bankspark_*'").isEmpty()


def test_history_table_prunes_partitions_and_deduplicates_rows(
    spark, catalog, tmp_path
):
    days = [date(2025, 6, 1) + timedelta(n) for n in range(5)]
    schema = "id bigint, version bigint, day date"
    history = HistoryTable(catalog, str(tmp_path), schema)
    history.append(
        make_df(spark, schema, [(n, 0, day) for n, day in enumerate(days)]), 0
    )
    for batch_id in (1, 1, 2):
        history.append(make_df(spark, schema, [(3, batch_id, days[3])]), batch_id)
    corrupt_files(tmp_path / f"day={day}" for day in days[:3])

    with ExternalTables(spark) as restarted_catalog:
        result_df = HistoryTable(restarted_catalog, str(tmp_path), schema).rows(
            2, col("day").isin(days[3:]), lambda df: df
        )
        assert values(result_df, "id", "version") == [(3, 1), (4, 0)]
        assert "(2 paths)" in get_physical_plan(result_df)


def test_id_ranges_are_fixed_width_for_dense_ids_and_capped_in_count_for_sparse_ids(
    spark,
):
    def get_upper_bounds(ids: list[int]) -> list[int]:
        return values(
            with_id_ranges(make_df(spark, "id long", list(zip(ids))), "id"), "ids_up_to"
        )

    width = 2**ID_RANGE_BITS
    sparse_ids = [-(2**63), *(n**9 for n in range(-99, 100)), 2**63 - 1]
    assert get_upper_bounds([-1, 0, width - 1, width]) == [
        -1,
        width - 1,
        width - 1,
        2 * width - 1,
    ]
    assert all(
        row_id <= upper_bound
        for row_id, upper_bound in zip(sparse_ids, get_upper_bounds(sparse_ids))
    )
    assert 1 < len(set(get_upper_bounds(sparse_ids))) <= RANGES_PER_BATCH + 1
