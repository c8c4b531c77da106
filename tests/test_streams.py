"""Tests for streaming jobs with out-of-order input, multiple micro-batches and restarts."""

import os
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bankspark import streaming
from bankspark.sources.pruning import ID_BUCKET_BITS, build_id_range_filter
from bankspark.streaming.balances import CardLedger
from bankspark.streaming.feeds import TriggerConfig
from bankspark.streaming.tables import BatchLog, UpsertTable
from tests.support import NOON, make_arrow_table, make_df, get_physical_plan, values

FEED_BY_STREAM = {
    "stream_card_balances": "card_movements",
    "stream_velocity_blocks": "card_movements",
    "stream_daily_withdrawal_limits": "card_movements",
    "stream_fee_settlement": "payments",
    "stream_statement_lines": "transfers",
    "stream_status_audit": "row_changes",
}


def copy_extracts_with_empty_feed(source: str, feed: str, dest_dir: Path) -> Path:
    """Copy the extracts, replacing the feed with an empty input directory, and return that directory."""
    shutil.copytree(source, dest_dir, ignore=shutil.ignore_patterns(f"{feed}.parquet"))
    (dest_dir / f"{feed}.parquet").mkdir()
    return dest_dir / f"{feed}.parquet"


def run_incrementally(spark, source: str, work_dir: Path, stream_name: str):
    session = spark.newSession()
    feed = FEED_BY_STREAM[stream_name]
    feed_dir = copy_extracts_with_empty_feed(source, feed, work_dir / "source")
    target = work_dir / "target"
    feed_table = pq.read_table(f"{source}/{feed}.parquet")
    shuffled_indices = random.Random(0).sample(range(len(feed_table)), len(feed_table))

    def write_chunks_and_run(*chunk_ids: int):
        for chunk_id in chunk_ids:
            pq.write_table(
                feed_table.take(shuffled_indices[chunk_id::3]),
                feed_dir / f"{chunk_id}.parquet",
            )
        return getattr(streaming, stream_name)(
            session,
            str(feed_dir.parent),
            str(target),
            pace=TriggerConfig(files_per_batch=1),
        )

    write_chunks_and_run(0, 1)
    # Delete the second batch's commit file to simulate a crash right after its output was written.
    for commit_file in [
        *target.glob("*/_checkpoint/commits/1"),
        *target.glob("*/_checkpoint/commits/.1.crc"),
    ]:
        commit_file.unlink()
    assert [
        commit_file.name for commit_file in target.glob("*/_checkpoint/commits/[0-9]")
    ] == ["0"]
    return write_chunks_and_run(2).toArrow()


def test_late_arriving_repayment_recomputes_refused_movements(
    spark, extracts, tmp_path, target
):
    feed_dir = copy_extracts_with_empty_feed(
        extracts(cards=[{"balance": 100}]), "card_movements", tmp_path / "source"
    )
    withdrawals = [{"amount": amount} for amount in (80, 50, 20)]
    movements = make_arrow_table(
        "card_movements", [{"kind": "repayment", "amount": 30}, *withdrawals]
    )
    ledger = CardLedger(spark, f"{target}/card_balances")

    pq.write_table(movements.slice(1), feed_dir / "on-time.parquet")
    streaming.stream_card_balances(spark, str(feed_dir.parent), target)
    assert values(ledger.refused_movements(), "movement_id") == [3]

    pq.write_table(movements.slice(0, 2), feed_dir / "late.parquet")
    balances_df = streaming.stream_card_balances(spark, str(feed_dir.parent), target)
    assert values(ledger.refused_movements(), "movement_id") == [4]
    assert values(balances_df, "closing_balance", "posted_count", "refused_count") == [
        (0, 3, 1)
    ]


def test_running_stream_processes_late_arriving_withdrawal(
    spark, extracts, tmp_path, target
):
    feed_dir = copy_extracts_with_empty_feed(
        extracts(), "card_movements", tmp_path / "source"
    )
    session = spark.newSession()
    hour = timedelta(hours=1)
    movements = make_arrow_table(
        "card_movements", [{"ts": NOON}, {"ts": NOON + hour}, {"ts": NOON - hour}]
    )

    def write_and_await_commit(table, batch_id: int) -> None:
        pq.write_table(table, tmp_path / "upload")
        (tmp_path / "upload").rename(feed_dir / f"{batch_id}.parquet")
        deadline = time.monotonic() + 120
        while not Path(
            target, "velocity_blocks/_checkpoint/commits", str(batch_id)
        ).exists():
            assert not stream_future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        options = {"limit": 2, "pace": TriggerConfig(every="200 milliseconds")}
        stream_future = pool.submit(
            streaming.stream_velocity_blocks,
            session,
            str(feed_dir.parent),
            target,
            **options,
        )
        try:
            write_and_await_commit(movements.slice(0, 2), 0)
            write_and_await_commit(movements.slice(2), 1)
        finally:
            for query in session.streams.active:
                query.stop()
    assert values(stream_future.result(), "card_id", "blocked_at") == [(1, NOON)]


def test_upsert_table_retains_existing_keys_in_each_snapshot(spark, target):
    table = UpsertTable(
        spark, target, "id bigint, value bigint", ["id"], snapshot_every=2
    )
    assert table.current().count() == 0
    for batch_id in range(4):
        table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id}L AS value"
            ),
            batch_id,
        )
        assert values(table.current(), "value") == [*range(batch_id + 1), batch_id]
    assert table.written_by(2).count() == 4
    assert values(table.current(before=2), "value") == [0, 1, 1]


@pytest.mark.parametrize(
    ("name", "options", "expected"),
    [
        ("stream_velocity_blocks", {"limit": 2}, [(1, NOON + timedelta(20))]),
        ("stream_card_balances", {}, [(1, 1, 5, 1)]),
    ],
)
def test_batch_reads_stay_bounded_as_history_grows(
    spark, extracts, tmp_path, monkeypatch, name, options, expected
):
    feed_dir = copy_extracts_with_empty_feed(
        extracts(cards=[{"balance": 50}]), "card_movements", tmp_path / "source"
    )
    on_time_rows = [
        {"movement_id": 10 * i, "ts": NOON + timedelta(5 * i)} for i in range(5)
    ]
    late_row = {"movement_id": 35, "ts": NOON + timedelta(20, hours=-1), "amount": 9}
    for i, row in enumerate([*on_time_rows, late_row]):
        pq.write_table(
            make_arrow_table("card_movements", [row]), feed_dir / f"{i}.parquet"
        )
        os.utime(feed_dir / f"{i}.parquet", (time.time() - 60 + i,) * 2)

    batches_read = []
    original_rows_of = BatchLog.rows_of
    monkeypatch.setattr(
        BatchLog,
        "rows_of",
        lambda log, batch_ids: batches_read.append(batch_ids)
        or original_rows_of(log, batch_ids),
    )
    monkeypatch.setattr("bankspark.streaming.tables.SNAPSHOT_EVERY", 2)
    result_df = getattr(streaming, name)(
        spark, str(feed_dir.parent), pace=TriggerConfig(files_per_batch=1), **options
    )
    assert result_df.collect() == expected
    assert max(map(len, batches_read)) <= 2


def test_id_range_filter_skips_ranges_not_in_batch(spark, tmp_path, monkeypatch):
    spark.range(0, 40 << ID_BUCKET_BITS, 1 << 10, numPartitions=40).write.parquet(
        str(tmp_path / "table")
    )
    ids = [1 << 10, 3 << 10, 20 << ID_BUCKET_BITS, 39 << ID_BUCKET_BITS]
    table_df = spark.read.parquet(str(tmp_path / "table"))
    batch_df = make_df(spark, "id long", list(zip([*ids, None])))
    pruned_df = table_df.filter(build_id_range_filter("id", batch_df))
    assert values(pruned_df, "id") == sorted([*ids, 2 << 10])
    assert "PushedFilters: [Or(" in get_physical_plan(pruned_df)
    monkeypatch.setattr("bankspark.sources.pruning.MAX_RANGES", 2)
    assert (
        set(ids)
        < set(values(table_df.filter(build_id_range_filter("id", batch_df)), "id"))
        < set(values(table_df, "id"))
    )
