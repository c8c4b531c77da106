"""Tests for incremental deliveries, repeated loads and consecutive jobs on one warehouse."""

import random
import re
import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from bankspark.model.constraints import RECORD_TABLES
from bankspark.model.schemas import FEEDS, get_primary_key
from bankspark.plans import quality, reports, requests, rules
from bankspark.plans.quality.load import WarehouseInUseError
from bankspark.plans.requests import queue
from bankspark.session import session_settings
from bankspark.sources.manifest import Manifest
from bankspark.sources.run import GENERATED_ID_OFFSET
from bankspark.streaming import stream_card_balances
from tests.support import (
    NOON,
    table_to_multiset,
    get_physical_plan,
    read_published_tables,
    read_table_values,
    values,
    write_extracts,
)

FEE_PAYMENT_REQUEST = {
    "request_type": "fee_payment",
    "fee_id": 1,
    "amount": 40,
    "pay_method": "cash",
}
SINGLE_FEE_TABLES = {"customers": [{}], "accounts": [{}], "cards": [{}], "fees": [{}]}

# Jobs whose output must not depend on delivery order or batching, mapped to the tables to compare.
ORDER_INDEPENDENT_JOBS = {
    "post_card_movements": ("cards", "card_postings", "refused_movements"),
    "merge_account_changes": (
        "accounts",
        "unmatched_account_changes",
        "refused_changes",
    ),
    "apply_change_feed": ("cards", "fees"),
}


def make_account_change(change_id: int, **overrides) -> dict:
    return {"change_id": change_id, "entity": "account", "account_id": 1, **overrides}


def test_stores_rows_delivered_after_job_inserts(spark, extracts, tmp_path, target):
    first = extracts(
        **SINGLE_FEE_TABLES,
        payments=[{}],
        row_changes=[{"entity": "payment"}],
        requests=[FEE_PAYMENT_REQUEST],
    )
    requests.process_payments(spark, first, target)
    payment = {"payment_id": 2, "amount": 999}
    block_change = make_account_change(2, new_status="blocked")
    later = write_extracts(
        tmp_path / "later",
        payments=[payment],
        row_changes=[block_change],
        requests=[FEE_PAYMENT_REQUEST, FEE_PAYMENT_REQUEST],
    )
    assert values(
        rules.cascade_account_status(spark, later, target), "card_id", "new_status"
    ) == [(1, "blocked")]
    requests.process_payments(spark, later, target)
    generated_rows = [(GENERATED_ID_OFFSET + 2, 40), (GENERATED_ID_OFFSET + 3, 40)]
    assert read_table_values(spark, target, "payments", "payment_id", "amount") == [
        (1, 10),
        (2, 999),
        *generated_rows,
    ]


def test_quarantines_delivered_row_with_reserved_id(spark, extracts, tmp_path, target):
    requests.process_payments(
        spark, extracts(**SINGLE_FEE_TABLES, requests=[FEE_PAYMENT_REQUEST]), target
    )
    later = write_extracts(
        tmp_path / "later",
        payments=[{"payment_id": GENERATED_ID_OFFSET + 1, "amount": 999}],
    )
    for _ in range(2):
        quality.ingest_delivery(spark, later, target)
    assert read_table_values(spark, target, "payments", "amount") == [40]
    assert read_table_values(
        spark, target, "clashing_payments", "amount", "reason"
    ) == [(999, "id_reserved_for_jobs")]


def test_deduplicates_overlapping_deliveries(spark, tmp_path, target):
    def ingest(name: str, *ids: int) -> tuple:
        source = write_extracts(
            tmp_path / name, payments=[{"payment_id": payment_id} for payment_id in ids]
        )
        return (
            quality.ingest_delivery(spark, source, target)
            .filter("table_name = 'payments'")
            .first()
        )

    assert ingest("monday", 1, 4, 4) == (1, "payments", 3, 2, 0, 2, 20)
    assert ingest("tuesday", 4, 2, 2, 5) == (2, "payments", 4, 2, 1, 4, 40)
    assert ingest("monday", 1, 4, 4) == (3, "payments", 3, 0, 0, 4, 40)


def test_counts_with_job_inserts_between_deliveries(spark, tmp_path, target):
    def ingest(name: str, ids: list[int]) -> list[tuple]:
        feeds = {
            "payments": [{"payment_id": n} for n in ids],
            "row_changes": [make_account_change(n) for n in ids],
        }
        source = write_extracts(
            tmp_path / name,
            **SINGLE_FEE_TABLES,
            **feeds,
            requests=[FEE_PAYMENT_REQUEST],
        )
        counts = quality.ingest_delivery(spark, source, target).filter(
            "table_name IN ('payments', 'row_changes')"
        )
        return sorted(counts.collect())

    assert ingest("may", [1, 3, 3]) == [
        (1, "payments", 3, 2, 0, 2, 20),
        (1, "row_changes", 3, 2, 0, 2, None),
    ]
    requests.process_payments(spark, target, target)
    assert ingest("june", [3, 2, 4]) == [
        (2, "payments", 3, 2, 1, 5, 80),
        (2, "row_changes", 3, 2, 1, 5, None),
    ]
    assert ingest("may", [1, 3, 3]) == [
        (3, "payments", 3, 0, 0, 5, 80),
        (3, "row_changes", 3, 0, 0, 5, None),
    ]


def test_reload_preserves_job_changes(spark, extracts, tmp_path, target):
    source = extracts(**SINGLE_FEE_TABLES, requests=[FEE_PAYMENT_REQUEST])
    counts = []
    for _ in range(2):
        counts.append(
            table_to_multiset(quality.load_bank_tables(spark, source, target).toArrow())
        )
        assert values(requests.process_payments(spark, source, target), "outcome") == [
            "recorded"
        ]
    with pytest.raises(WarehouseInUseError):
        quality.load_bank_tables(
            spark, write_extracts(tmp_path / "other", **SINGLE_FEE_TABLES), target
        )
    assert counts[0] == counts[1]
    assert read_table_values(spark, target, "payments", "amount") == [40]
    assert read_table_values(spark, target, "fees", "status") == ["paid"]


def run_batch_and_incremental(
    spark, source: str, base_dir: Path, name: str
) -> list[dict]:
    job, outputs = getattr(rules, name), []
    split_dirs = [
        str(shutil.copytree(source, base_dir / f"piece-{index}")) for index in range(3)
    ]
    for feed in FEEDS:
        feed_table = pq.read_table(f"{source}/{feed}.parquet")
        shuffled_indices = random.Random(0).sample(
            range(len(feed_table)), len(feed_table)
        )
        for split_index, split_dir in enumerate(split_dirs):
            pq.write_table(
                feed_table.take(shuffled_indices[split_index::3]),
                f"{split_dir}/{feed}.parquet",
            )
    for deliveries in ([source], split_dirs):
        target = base_dir / f"warehouse-{len(deliveries)}"
        *_, result = [job(spark, delivery, str(target)) for delivery in deliveries]
        outputs.append(
            {
                "result": table_to_multiset(result.toArrow()),
                **read_published_tables(spark, target),
            }
        )
    return outputs


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_out_of_order_deliveries_match_single_batch(
    spark, in_parallel, unruly, tmp_path_factory, name
):
    batch_tables, incremental_tables = in_parallel(
        lambda name: run_batch_and_incremental(
            spark, unruly, tmp_path_factory.mktemp(name), name
        )
    )
    for table in ("result", *ORDER_INDEPENDENT_JOBS[name]):
        assert incremental_tables[table] == batch_tables[table], table


@pytest.mark.parametrize(
    ("name", "feed", "row"),
    [
        ("post_card_movements", "card_movements", {}),
        ("statement_lines", "transfers", {}),
        ("audit_status_changes", "row_changes", {"entity": "card"}),
    ],
)
def test_incremental_run_pushes_down_id_filter(
    spark, extracts, tmp_path, target, monkeypatch, name, feed, row
):
    job = getattr(rules, name)
    key = get_primary_key(feed)
    plans = []
    original_write = DataFrameWriter.parquet
    job(spark, extracts(**SINGLE_FEE_TABLES, **{feed: [row] * 3}), target)

    def capture_plan_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    old_paths = [
        path
        for files in Manifest.published(spark, target).tables.values()
        for path in files.paths
    ]
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        result = job(
            spark,
            write_extracts(tmp_path / "later", **{feed: [{key: 900, **row}]}),
            target,
        )
    assert values(result, key) == [1, 2, 3, 900]
    scans = [
        line
        for line in "".join(plans).splitlines()
        if f"[{key}#" in line and any(path in line for path in old_paths)
    ]
    assert len(scans) > 2 and all(
        re.search(rf"GreaterThan\w*\({key},900\)", scan) for scan in scans
    )


def test_batch_and_streaming_balances_match(spark, unruly, target):
    rules.post_card_movements(spark, unruly, target)
    stream_balances = values(
        stream_card_balances(spark, unruly), "card_id", "closing_balance"
    )
    assert stream_balances and set(stream_balances) <= set(
        read_table_values(spark, target, "cards", "card_id", "balance")
    )


def test_late_repayment_covers_previously_refused_debit(
    spark, extracts, tmp_path, target
):
    source = extracts(
        cards=[{"balance": 100}], card_movements=[{"movement_id": 2, "amount": 120}]
    )
    assert values(rules.post_card_movements(spark, source, target), "outcome") == [
        "refused"
    ]
    late_source = write_extracts(
        tmp_path / "late", card_movements=[{"kind": "repayment", "amount": 30}]
    )
    postings = rules.post_card_movements(spark, late_source, target)
    assert values(postings, "outcome", "balance_after") == [
        ("posted", 130),
        ("posted", 10),
    ]
    assert read_table_values(spark, target, "refused_movements", "reason") == []


def test_late_account_change_merges_without_overwriting_newer_values(
    spark, extracts, tmp_path, target
):
    source = extracts(
        accounts=[{}],
        row_changes=[make_account_change(5, old_amount=0, new_amount=500)],
    )
    rules.merge_account_changes(spark, source, target)
    changes = [
        make_account_change(4, old_amount=0, new_amount=400, new_status="active"),
        make_account_change(6, old_amount=500, new_status="blocked"),
    ]
    merged = rules.merge_account_changes(
        spark, write_extracts(tmp_path / "late", row_changes=changes), target
    )
    assert values(merged, "balance", "status", "change_count") == [(500, "active", 3)]
    assert read_table_values(
        spark, target, "refused_changes", "change_id", "reason"
    ) == [(6, "null_balance")]


def test_late_discount_uses_point_in_time_base_amount(
    spark, extracts, tmp_path, target
):
    card = {"discount_periods": [{"discount_code": "d01", "valid_from": NOON.date()}]}
    base_change = {"change_id": 5, "entity": "fee", "fee_id": 1, "new_amount": 300}
    rules.apply_change_feed(
        spark, extracts(cards=[card], fees=[{}], row_changes=[base_change]), target
    )

    def apply_discount_change(change_id: int) -> list[tuple]:
        change = {
            "change_id": change_id,
            "entity": "discount",
            "code": "d01",
            "new_rate": Decimal("0.1"),
        }
        rules.apply_change_feed(
            spark,
            write_extracts(tmp_path / str(change_id), row_changes=[change]),
            target,
        )
        return read_table_values(spark, target, "fees", "base_amount", "total_amount")

    assert apply_discount_change(4) == [(300, 90)]
    assert apply_discount_change(6) == [(300, 270)]


def test_account_closed_twice_is_listed_once(spark, extracts, tmp_path, target):
    request = {"request_type": "close_account", "account_number": "1"}
    requests.close_accounts(
        spark,
        extracts(accounts=[{"balance": 70, "status": "active"}], requests=[request]),
        target,
    )
    closed = requests.close_accounts(
        spark, write_extracts(tmp_path / "later", requests=[request, request]), target
    )
    assert values(closed, "account_id", "old_status", "old_balance") == [
        (1, "active", 70)
    ]


def test_fee_without_status_or_card_can_be_paid(spark, extracts, target):
    source = extracts(fees=[{"status": None}], requests=[FEE_PAYMENT_REQUEST])
    assert values(requests.process_payments(spark, source, target), "outcome") == [
        "recorded"
    ]
    assert read_table_values(spark, target, "payments", "account_id") == [-1]
    assert values(
        reports.fee_collection_status(spark, target), "past_due", "untouched"
    ) == [(False, False)]


def test_queue_resumes_after_failure_with_one_receipt_per_request(
    spark, extracts, target, monkeypatch
):
    cases = [
        ({"request_type": "rekey", "customer_id": 1, "new_customer_id": 9}, "rekeyed"),
        ({**FEE_PAYMENT_REQUEST, "reference": "WEB7"}, "recorded"),
        (
            {
                "request_type": "dated_fee",
                "card_id": 1,
                "amount": 40,
                "due_on": NOON.date(),
            },
            "issued",
        ),
        ({"request_type": "new_card", "account_id": 2}, "accepted"),
        (
            {
                "request_type": "open_account",
                "customer_id": 1,
                "account_type": "checking",
            },
            "opened",
        ),
        ({"request_type": "reference", "reference": "web"}, "handed_out"),
        ({"request_type": "delete_account", "account_id": 1}, "deletable"),
        ({"request_type": "delete_account"}, "missing_value"),
        ({"request_type": "quote", "card_type": "gold", "amount": 5}, "unknown_type"),
        ({"request_type": "complain"}, "unknown_type"),
    ]
    rows = [
        {"request_id": request_id, **request}
        for request_id, (request, _) in enumerate(cases)
    ]
    source = extracts(customers=[{}], accounts=[{}], requests=rows * 2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setitem(queue.JOBS, "quote", lambda *args: 1 / 0)
        requests.run_request_queue(spark, source, target)

    receipts = requests.run_request_queue(spark, source, target)
    assert values(receipts, "outcome") == [outcome for _, outcome in cases]
    assert values(receipts, "refused") == [False] * 7 + [True] * 3
    assert read_table_values(
        spark, target, "accounts", "account_id", "customer_id"
    ) == [(2, 9)]
    assert read_table_values(
        spark, target, "fees", "card_id", "customer_id", "status"
    ) == [(1, 9, "paid")]
    assert read_table_values(spark, target, "reference_receipts", "new_reference") == [
        "WEB008"
    ]


def test_queue_rejects_deletes_with_outstanding_debt(spark, extracts, target):
    rows = [
        {"request_type": "delete_customer", "customer_id": 1},
        {"request_type": "delete_account", "account_id": 1},
    ]
    source = extracts(
        customers=[{}], accounts=[{}], loans=[{"remaining": 5000}], requests=rows
    )
    assert (
        values(requests.run_request_queue(spark, source, target), "outcome", "refused")
        == [("has_debt", True)] * 2
    )
    assert (
        read_table_values(spark, target, "customers", "customer_id")
        == read_table_values(spark, target, "loans", "loan_id")
        == [1]
    )


def test_queue_preserves_key_uniqueness_and_referential_integrity(spark, tiny, target):
    quality.load_bank_tables(spark, tiny, target)
    receipts = requests.run_request_queue(spark, tiny, target)
    tables = read_published_tables(spark, target)
    assert values(receipts, "request_id") == sorted(
        {row[0] for row in tables["requests"]}
    )
    for table in RECORD_TABLES:
        assert len({row[0] for row in tables[table]}) == tables[table].total(), table
    assert (
        quality.orphan_rows(spark, target)
        .filter("endswith(column_name, '_id')")
        .isEmpty()
    )
