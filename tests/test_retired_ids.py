"""Tests that deleted, merged or rekeyed IDs are never reused and late-arriving references to them are reconciled.

All emails and identity numbers are synthetic.
"""

import random
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from bankspark import Bank
from bankspark.model.constraints import REFERENCING_FEEDS
from bankspark.model.schemas import COLUMNS
from bankspark.plans import late_rows, maintenance, quality, requests
from bankspark.plans.cascades import rekey_with_dependents
from bankspark.plans.quality.ids import resolve_retired_ids
from bankspark.sources.manifest import Manifest
from bankspark.sources.run import GENERATED_ID_OFFSET, Run, unreconciled
from tests.support import (
    NOON,
    make_df,
    read_published_tables,
    read_table_values,
    values,
    write_extracts,
)

# Two customers, each with one row per table. The second customer's rows have the highest IDs.
TWO_ROW_TABLES = {
    "lookups": [{"code": "classic", "kind": "card_type"}],
    "customers": [{}, {}],
    "accounts": [{}, {"customer_id": 2}],
    "cards": [{}, {"customer_id": 2, "account_id": 2}],
    "fees": [{"active": True}, {"customer_id": 2, "card_id": 2}],
    "fee_bills": [{"cutoff_on": date(2025, 1, 1)}, {"fee_id": 2}],
}
CUSTOMER_FIELDS = {
    "full_name": "Test Person",
    "email": "new@bank.example",
    "document_no": "DOC-1",
}
ORDER_FIELDS = {"amount": 1, "due_on": NOON.date()}
ONBOARD_REQUEST = {
    "request_type": "onboard",
    "card_type": "classic",
    "account_id": 1,
    **CUSTOMER_FIELDS,
    **ORDER_FIELDS,
}
OPEN_ACCOUNT_REQUEST = {
    "request_type": "open_account",
    "customer_id": 1,
    "account_type": "checking",
}

# Maps each job to its target table and a request that makes it insert one row.
INSERT_JOBS = {
    requests.screen_new_accounts: ("accounts", OPEN_ACCOUNT_REQUEST),
    requests.screen_new_cards: ("cards", {"request_type": "new_card", "account_id": 1}),
    requests.issue_fees_with_tier_discount: (
        "fees",
        {"request_type": "tier_fee", "card_id": 1, **ORDER_FIELDS},
    ),
    requests.issue_fees_with_dated_discount: (
        "fees",
        {"request_type": "dated_fee", "card_id": 1, **ORDER_FIELDS},
    ),
    maintenance.generate_monthly_bills: ("fee_bills", {"request_type": "none needed"}),
    requests.onboard_customers: ("customers", ONBOARD_REQUEST),
}

# Jobs that retire IDs, and the log tables that must be identical regardless of how the feeds are batched.
CASCADE_CASES = {
    "merge": ([quality.merge_duplicate_customers], ["merged_rows", "id_successors"]),
    "delete": ([requests.delete_customers], ["deleted_rows"]),
    "rekey": ([requests.cascade_rekey], ["rekeyed_rows", "id_successors"]),
    "all": (
        [
            quality.merge_duplicate_customers,
            requests.delete_customers,
            requests.cascade_rekey,
        ],
        ["deleted_rows", "rekeyed_rows", "id_successors"],
    ),
}


def make_rekey_request(old_id: int, new_id: int, **overrides) -> dict:
    return {
        "request_type": "rekey",
        "customer_id": old_id,
        "new_customer_id": new_id,
        **overrides,
    }


def delete(customer_id: int, **overrides) -> dict:
    return {"request_type": "delete_customer", "customer_id": customer_id, **overrides}


def make_payment_change(change_id: int, payment_id: int) -> dict:
    return {"change_id": change_id, "entity": "payment", "payment_id": payment_id}


@pytest.fixture(scope="module")
def after_deletion(spark, tmp_path_factory) -> Path:
    """Build a warehouse where customer 2 and its dependent rows, including payment 1, have been deleted.

    Change 2 references payment 4, which has not arrived yet.
    """
    base_dir = tmp_path_factory.mktemp("deletion")
    request_rows = [delete(2), *(request for _, request in INSERT_JOBS.values())]
    feeds = {
        "payments": [{"customer_id": 2}],
        "row_changes": [make_payment_change(2, 4)] * 2,
        "requests": request_rows,
    }
    source = write_extracts(base_dir / "extracts", **TWO_ROW_TABLES, **feeds)
    requests.delete_customers(spark, source, str(base_dir / "warehouse"))
    return base_dir / "warehouse"


def clone_warehouse(warehouse: Path, base_dir: Path) -> str:
    """Create a shallow clone of a warehouse by copying its manifests, and return the clone's path."""
    shutil.copytree(warehouse / "_manifests", base_dir / "branch" / "_manifests")
    return str(base_dir / "branch")


@pytest.mark.parametrize("job", INSERT_JOBS)
def test_next_id_exceeds_deleted_id(
    spark, in_parallel, after_deletion, tmp_path_factory, job
):
    def run_job_and_get_ids(job) -> dict[str, list]:
        target = clone_warehouse(after_deletion, tmp_path_factory.mktemp("creation"))
        job(spark, target, target)
        return {
            table: sorted(row[0] for row in rows)
            for table, rows in read_published_tables(spark, target).items()
        }

    ids_by_table = in_parallel(run_job_and_get_ids)
    assert ids_by_table[INSERT_JOBS[job][0]] == [1, 3]
    assert ids_by_table["cards"] == (
        [1, 3]
        if job in (requests.onboard_customers, requests.screen_new_cards)
        else [1]
    )


@pytest.mark.parametrize(
    "job", [quality.merge_duplicate_customers, requests.cascade_rekey]
)
def test_next_customer_id_exceeds_merged_or_rekeyed_id(
    spark, in_parallel, tmp_path_factory, job
):
    def onboard_after_job(job) -> list[int]:
        base_dir = tmp_path_factory.mktemp("renumbered")
        duplicates = [
            {"customer_id": customer_id, "email": "same@bank.example"}
            for customer_id in (1, 50)
        ]
        tables = {
            **TWO_ROW_TABLES,
            "customers": duplicates,
            "requests": [make_rekey_request(50, 7), ONBOARD_REQUEST],
        }
        source = write_extracts(base_dir / "extracts", **tables)
        target = str(base_dir / "warehouse")
        job(spark, source, target)
        return values(requests.onboard_customers(spark, source, target), "customer_id")

    assert in_parallel(onboard_after_job) == [51]


def test_next_id_exceeds_quarantined_id(spark, extracts, target):
    source = extracts(
        customers=[{}],
        accounts=[{}, {"status": "frozen"}],
        requests=[OPEN_ACCOUNT_REQUEST],
    )
    quality.load_bank_tables(spark, source, target)
    assert values(
        requests.screen_new_accounts(spark, source, target), "account_id"
    ) == [3]


def test_next_history_id_exceeds_purged_id(spark, extracts, target):
    payment = {
        "request_type": "fee_payment",
        "fee_id": 1,
        "amount": 1,
        "pay_method": "cash",
    }
    requests.process_payments(spark, extracts(fees=[{}], requests=[payment]), target)
    assert maintenance.purge_initial_history(
        spark, target, target, as_of=date(2030, 1, 1)
    ).isEmpty()
    assert (
        Run(spark, target, target).last_own_id("row_changes") == GENERATED_ID_OFFSET + 1
    )


def test_late_rows_are_remapped_through_merge_and_chained_rekeys(
    spark, extracts, tmp_path, target
):
    def write_batch(name: str, payer_ids: dict[int, int], *request_rows: dict) -> str:
        payments = [
            {"payment_id": payment_id, "customer_id": customer_id}
            for payment_id, customer_id in payer_ids.items()
        ]
        return write_extracts(
            tmp_path / name, payments=payments, requests=list(request_rows)
        )

    source = extracts(
        customers=[{"email": "same@bank.example"}] * 2 + [{}] * 2,
        requests=[make_rekey_request(1, 9)],
    )
    quality.merge_duplicate_customers(spark, source, target)
    requests.cascade_rekey(spark, source, target)
    request_rows = (
        make_rekey_request(9, 12, request_id=2),
        make_rekey_request(3, 1, request_id=3),
        make_rekey_request(4, 2, request_id=4),
    )
    requests.cascade_rekey(spark, write_batch("second", {1: 2}, *request_rows), target)
    assert read_table_values(
        spark, target, "refused_requests", "request_id", "reason"
    ) == [(3, "id_retired"), (4, "id_retired")]
    retired_ids_df = resolve_retired_ids(Bank.open(spark, target), "customers")
    assert sorted(retired_ids_df.collect()) == [
        (1, "rekeyed", 12, 2),
        (2, "merged", 12, 3),
        (9, "rekeyed", 12, 1),
    ]

    changes_df = requests.cascade_rekey(
        spark, write_batch("third", {1: 2, 2: 1, 3: 2, 4: 9, 5: 12, 6: 77}), target
    )
    assert read_table_values(spark, target, "payments", "customer_id") == [12] * 5 + [
        77
    ]
    assert sorted(
        changes_df.filter("table_name = 'payments' AND row_id = 3").collect()
    ) == [
        ("payments", 3, 1, 9),
        ("payments", 3, 9, 12),
    ]
    remapped_df = quality.reconcile_late_rows(spark, target, target).drop("table_name")
    # Payment 1 arrived while the ID chain still resolved to 9. The second rekey then updated it directly.
    assert values(remapped_df, "old_customer_id", "new_customer_id") == [
        (2, 9),
        (1, 12),
        (2, 12),
        (9, 12),
    ]


def test_rekey_to_deleted_id_is_refused(spark, after_deletion, tmp_path):
    target = clone_warehouse(after_deletion, tmp_path)
    request = make_rekey_request(1, 2, request_id=99)
    assert requests.cascade_rekey(
        spark, write_extracts(tmp_path / "later", requests=[request]), target
    ).isEmpty()
    assert read_table_values(
        spark, target, "refused_requests", "request_id", "reason"
    ) == [(99, "id_retired")]


def test_late_children_of_deleted_rows_are_quarantined_atomically(
    spark, after_deletion, tmp_path, monkeypatch
):
    feeds = {
        "payments": [
            {"customer_id": 2},
            {},
            {"customer_id": 8, "fee_id": 8},
            {"account_id": 2, "fee_id": 2},
        ],
        "card_movements": [{}, {"card_id": 2}],
        "transfers": [{}, {"target_account_id": 2}],
        "row_changes": [
            make_payment_change(1, 1),
            make_payment_change(3, 2),
            make_payment_change(4, 4),
            {**make_payment_change(5, 4), "entity": "card", "card_id": 2},
        ],
    }
    target = clone_warehouse(after_deletion, tmp_path)
    late_source = write_extracts(tmp_path / "late", **feeds)
    Run(spark, late_source, target)
    ingested_tables = read_published_tables(spark, target)
    assert ingested_tables[unreconciled("payments")] == ingested_tables["payments"]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Manifest, "publish", lambda *args: 1 / 0)
        quality.reconcile_late_rows(spark, late_source, target)
    assert read_published_tables(spark, target) == ingested_tables

    expected_removed = [
        ("card_movements", 2),
        ("payments", 4),
        *(("row_changes", row_id) for row_id in (1, 2, 4)),
        ("transfers", 2),
    ]
    report_df = quality.reconcile_late_rows(spark, late_source, target)
    assert sorted(report_df.collect()) == [
        (*row, "removed", None, None) for row in expected_removed
    ]
    reconciled_tables = read_published_tables(spark, target)
    assert [
        sorted(row[0] for row in reconciled_tables[feed]) for feed in REFERENCING_FEEDS
    ] == [[2, 3], [1], [1], [3, 5]]
    reasons = ["deleted_account_id", "deleted_fee_id"]
    assert read_table_values(
        spark, target, "removed_payments", "payment_id", "amount", "reasons"
    ) == [(4, 10, reasons)]
    assert (
        read_table_values(spark, target, "removed_row_changes", "reasons")
        == [["deleted_payment_id"]] * 3
    )

    quality.reconcile_late_rows(
        spark, write_extracts(tmp_path / "again", **feeds), target
    )
    assert read_published_tables(spark, target) == reconciled_tables
    monkeypatch.setattr(late_rows, "_stale_references", None)
    assert quality.reconcile_late_rows(spark, target, target).count() == len(
        expected_removed
    )


def corrupt_parquet_data_pages(path: Path) -> None:
    """Zero out a test Parquet file's data pages, keeping the footer, so only a scan that skips them succeeds."""
    content = path.read_bytes()
    footer_offset = len(content) - pq.read_metadata(path).serialized_size - 8
    path.write_bytes(content[:4].ljust(footer_offset, b"\0") + content[footer_offset:])


def test_late_row_reconciliation_does_not_scan_older_rows(
    spark, extracts, tmp_path, target
):
    source = extracts(
        **TWO_ROW_TABLES,
        payments=[{}, {}],
        row_changes=[make_payment_change(1, 1)],
        requests=[delete(2)],
    )
    requests.delete_customers(spark, source, target)
    feeds = {
        "payments": [{"payment_id": 90, "customer_id": 2}, {"payment_id": 91}],
        "row_changes": [make_payment_change(70, 90)],
    }
    for feed in feeds:
        corrupt_parquet_data_pages(Path(source, f"{feed}.parquet"))

    report_df = quality.reconcile_late_rows(
        spark, write_extracts(tmp_path / "late", **feeds), target
    )
    assert values(report_df, "table_name", "row_id") == [
        ("payments", 90),
        ("row_changes", 70),
    ]
    assert read_table_values(spark, target, "removed_payments", "payment_id") == [90]


def test_audit_detects_reused_ids_and_stale_or_early_arriving_references(
    spark, after_deletion, tmp_path
):
    target = clone_warehouse(after_deletion, tmp_path)
    run = Run(
        spark,
        write_extracts(
            tmp_path / "late", card_movements=[{"card_id": n} for n in (2, 2, 3)]
        ),
        target,
    )
    run.append(
        "accounts",
        run.bank.table("accounts").withColumn("account_id", col("account_id") + 1),
    )
    run.commit()
    audit = {
        table: tuple(metrics)
        for table, *metrics in quality.id_usage_audit(spark, target).collect()
    }
    assert (audit["cards"], audit["accounts"]) == (
        (2, 1, 1, 0, 2, 1),
        (2, 2, 1, 1, 0, 0),
    )


def test_late_rows_are_remapped_after_rekeying_any_table(
    spark, extracts, tmp_path, target
):
    run = Run(spark, extracts(accounts=[{}, {}]), target)
    rekey_with_dependents(
        run, "accounts", make_df(spark, "old_id long, new_id long", [(1, 10), (2, 20)])
    )
    run.commit()
    late_source = write_extracts(
        tmp_path / "late", transfers=[{"target_account_id": 2}], card_movements=[{}]
    )
    assert quality.reconcile_late_rows(spark, late_source, target).collect() == [
        ("transfers", 1, "moved", None, None)
    ]
    assert read_table_values(
        spark, target, "transfers", "source_account_id", "target_account_id"
    ) == [(10, 20)]


def run_jobs_and_read_tables(
    spark, source: str, base_dir: Path, jobs: list, num_batches: int
) -> dict[str, set]:
    """Run all jobs on the first batch and only the last job on each later batch, then return the published tables."""
    for batch_index in range(num_batches):
        batch_dir = shutil.copytree(source, base_dir / f"piece-{batch_index}")
        for feed in REFERENCING_FEEDS:
            rows = pq.read_table(f"{source}/{feed}.parquet")
            shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
            pq.write_table(
                rows.take(shuffled_indices[batch_index::num_batches]),
                batch_dir / f"{feed}.parquet",
            )
        for job in jobs[-1:] if batch_index else jobs:
            job(spark, str(batch_dir), str(base_dir / "warehouse"))
    return {
        table: set(rows)
        for table, rows in read_published_tables(spark, base_dir / "warehouse").items()
    }


@pytest.mark.parametrize("name", CASCADE_CASES)
def test_incremental_batches_match_single_batch(
    spark, in_parallel, unruly, tmp_path_factory, name
):
    single_batch_tables, incremental_tables = in_parallel(
        lambda name: [
            run_jobs_and_read_tables(
                spark, unruly, tmp_path_factory.mktemp(name), CASCADE_CASES[name][0], n
            )
            for n in (1, 3)
        ]
    )
    assert incremental_tables["reconciled_rows"]
    for table in (*COLUMNS, "id_marks", *CASCADE_CASES[name][1]):
        assert incremental_tables[table] == single_batch_tables[table], table
