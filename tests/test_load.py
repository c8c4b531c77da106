import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import shiftright

from bankspark import Bank
from bankspark.plans.quality import load_bank_tables
from bankspark.plans.quality.load import ID_BUCKET_BITS, SchemaMismatchError
from bankspark.session import session_settings
from bankspark.sources.manifest import Manifest
from bankspark.sources.partitions import PARTITION_BYTES_SETTING
from tests.support import make_arrow_table, get_physical_plan, read_table_values


def test_quarantine_cascades_to_children_and_load_is_idempotent(
    spark, extracts, target
):
    source = extracts(
        customers=[{}],
        accounts=[{}, {"status": "frozen"}],
        cards=[{}, {"second_account_id": 2}],
        fees=[{}, {"card_id": 2}],
        payments=[{}, {"payment_id": 1}, {"fee_id": 1}, {"fee_id": 2, "amount": 0}],
    )
    for _ in range(2):
        counts = load_bank_tables(spark, source, target)

    assert tuple(counts.filter("table_name = 'payments'").first()) == (
        "payments",
        4,
        1,
        1,
        2,
    )
    assert read_table_values(spark, target, "payments", "payment_id") == [1, 3]
    assert read_table_values(spark, target, "quarantined_accounts", "reasons") == [
        ["bad_status"]
    ]
    assert read_table_values(spark, target, "quarantined_cards", "reasons") == [
        ["unknown_second_account_id"]
    ]
    assert read_table_values(
        spark, target, "quarantined_payments", "payment_id", "reasons"
    ) == [(4, ["unknown_fee_id", "bad_amount"])]
    assert read_table_values(spark, target, "quarantined_customers", "reasons") == []
    assert "Exchange" not in get_physical_plan(
        Bank.open(spark, target).payments("amount")
    )


def test_feed_files_are_clustered_by_id_bucket(spark, extracts, target):
    movements = [
        {"movement_id": (bucket << ID_BUCKET_BITS) + offset}
        for bucket in range(12)
        for offset in range(30)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        load_bank_tables(
            spark,
            extracts(
                customers=[{}], accounts=[{}], cards=[{}], card_movements=movements
            ),
            target,
        )
    loaded_df = Bank.open(spark, target).table("card_movements")
    bucket_files = (
        loaded_df.select(
            shiftright("movement_id", ID_BUCKET_BITS), "_metadata.file_name"
        )
        .distinct()
        .collect()
    )
    assert sorted(bucket for bucket, _ in bucket_files) == list(range(12))
    assert len({file for _, file in bucket_files}) > 1


def test_large_table_is_partitioned_by_id_range(spark, extracts, target):
    source = extracts(
        customers=[{}],
        accounts=[{"status": "frozen" if n % 10 else "active"} for n in range(2000)],
    )
    with session_settings(spark, {PARTITION_BYTES_SETTING: "6000"}):
        counts = load_bank_tables(spark, source, target)
    assert tuple(counts.filter("table_name = 'accounts'").first()) == (
        "accounts",
        2000,
        0,
        1800,
        200,
    )
    assert read_table_values(spark, target, "accounts", "account_id") == list(
        range(1, 2001, 10)
    )
    paths = Manifest.published(spark, target).tables["accounts"].paths
    assert len(paths) > 1 and all("/fate=loaded/id_range=" in path for path in paths)


@pytest.mark.parametrize(
    ("distort", "complaint"),
    [
        (lambda table: table.drop_columns("remaining"), "remaining is missing"),
        (
            lambda table: table.append_column("note", pa.array([""])),
            "note is string, declared nowhere",
        ),
        (
            lambda table: table.set_column(2, "principal", pa.array([1.0])),
            "principal is double",
        ),
    ],
)
def test_load_fails_on_schema_mismatch(spark, extracts, target, distort, complaint):
    source = extracts()
    pq.write_table(distort(make_arrow_table("loans", [{}])), f"{source}/loans.parquet")
    with pytest.raises(SchemaMismatchError, match=f"loans: {complaint}"):
        load_bank_tables(spark, source, target)
    assert Manifest.published(spark, target) is None
