from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit, raise_error

from bankspark import Bank
from bankspark.plans.reports import monthly_payment_income
from bankspark.session import session_settings
from bankspark.sources.manifest import Manifest
from bankspark.sources.partitions import PARTITION_BYTES_SETTING
from bankspark.sources.run import Run
from bankspark.sources.scratch import (
    materialize,
    new_shared_path,
    short_lived_intermediates,
)
from tests.support import (
    NOON,
    make_arrow_table,
    get_physical_plan,
    read_table_values,
    values,
    write_extracts,
)


def test_multi_table_commit_is_atomic(spark, extracts, target):
    run = Run(spark, extracts(accounts=[{}], cards=[{}]), target)
    run.commit()
    run.merge("accounts", run.bank.accounts(), "account_id", status=lit("closed"))
    run.record("closures", run.bank.cards())
    assert read_table_values(spark, target, "accounts", "status") == [None]
    assert "closures" not in Bank.open(spark, target).table_names

    pre_commit_snapshot = Bank.open(spark, target)
    run.commit()
    assert read_table_values(spark, target, "accounts", "status") == ["closed"]
    assert read_table_values(spark, target, "closures", "card_id") == [1]
    assert pre_commit_snapshot.table("accounts").first().status is None


def test_failed_write_publishes_no_changes(spark, extracts, target):
    run = Run(spark, extracts(accounts=[{}], cards=[{}]), target)
    run.commit()
    run.merge("accounts", run.bank.accounts(), "account_id", status=lit("closed"))
    run.merge("cards", run.bank.cards(), "card_id", status=raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        run.commit()
    assert read_table_values(spark, target, "accounts", "status") == [None]


def test_only_one_concurrent_run_can_commit(spark, extracts, target):
    source = extracts(accounts=[{}])
    first_run = Run(spark, source, target)
    second_run = Run(spark, source, target)
    for run, status in ((first_run, "closed"), (second_run, "blocked")):
        run.merge("accounts", run.bank.accounts(), "account_id", status=lit(status))
    first_run.commit()
    with pytest.raises(Py4JJavaError, match="FileAlreadyExists"):
        second_run.commit()
    assert read_table_values(spark, target, "accounts", "status") == ["closed"]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    ids = [n**5 for n in range(1, 401)]
    source = write_extracts(
        tmp_path / "name with spaces",
        accounts=[{"account_id": account_id} for account_id in ids],
    )
    extract_path = Path(source, "accounts.parquet")
    target = str(tmp_path / "a warehouse")
    run = Run(spark, source, target)

    def close_account(account_id: int) -> set[str]:
        account_df = run.bank.accounts(where=col("account_id") == account_id)
        run.merge("accounts", account_df, "account_id", status=lit("closed"))
        run.commit()
        return set(Manifest.published(spark, target).tables["accounts"].paths)

    with session_settings(
        spark, {PARTITION_BYTES_SETTING: str(extract_path.stat().st_size // 4 + 1)}
    ):
        initial_paths = close_account(ids[0])
    id_ranges = sorted(
        sorted(spark.read.parquet(path).toArrow()["account_id"].to_pylist())
        for path in initial_paths
    )
    assert sum(id_ranges, []) == ids
    assert len(id_ranges) == 4 and all(
        80 < len(id_range) < 120 for id_range in id_ranges
    )

    # Corrupt the extract to verify that it is never read again after being rewritten.
    extract_path.write_text("not Parquet")
    updated_paths = close_account(ids[-1])
    assert (len(updated_paths), len(updated_paths & initial_paths)) == (4, 3)
    assert close_account(-1) == updated_paths
    assert read_table_values(spark, target, "accounts", "status") == [
        "closed",
        *[None] * 398,
        "closed",
    ]
    assert get_physical_plan(run.bank.table("accounts")).count("FileScan") == 1


def test_merge_compacts_affected_small_files(spark, extracts, tmp_path, target):
    Run(spark, extracts(payments=[{}]), target).commit()
    for payment_id in (2, 3, 4):
        run = Run(
            spark,
            write_extracts(
                tmp_path / str(payment_id), payments=[{"payment_id": payment_id}]
            ),
            target,
        )
    run.merge(
        "payments",
        run.bank.payments(where=col("payment_id") != 3),
        "payment_id",
        amount=lit(7),
    )
    run.commit()
    assert read_table_values(spark, target, "payments", "amount") == [7, 7, 10, 7]
    assert len(Manifest.published(spark, target).tables["payments"].paths) == 2


def test_empty_appends_do_not_add_manifest_paths(spark, extracts, target):
    run = Run(spark, extracts(cards=[{}]), target)
    for _ in range(3):
        run.append_new("seen_cards", run.bank.cards(), "card_id")
        run.commit()
    assert len(Manifest.published(spark, target).tables["seen_cards"].paths) == 1


def test_rejects_rewrite_and_append_to_same_table_in_one_commit(
    spark, extracts, target
):
    run = Run(spark, extracts(accounts=[{}], cards=[{}]), target)
    run.merge("accounts", run.bank.accounts(), "account_id", status=lit("closed"))
    run.append("cards", run.bank.table("cards"))
    with pytest.raises(ValueError, match="pending change to accounts"):
        run.append("accounts", run.bank.table("accounts"))
    with pytest.raises(ValueError, match="pending change to cards"):
        run.replace("cards", run.bank.table("cards"))


def test_append_rejects_schema_mismatch(spark, extracts, target):
    run = Run(spark, extracts(), target)
    with pytest.raises(ValueError, match="accounts has the columns"):
        run.append("accounts", run.bank.accounts("balance"))


def test_incremental_load_appends_only_new_feed_rows(spark, extracts, tmp_path, target):
    run = Run(spark, extracts(accounts=[{}], payments=[{}, {}]), target)
    run.merge("payments", run.bank.payments(), "payment_id", status=lit("cancelled"))
    run.commit()

    payments = [{"payment_id": payment_id} for payment_id in (2, 3, 3)]
    incremental_source = write_extracts(
        tmp_path / "later", accounts=[{}, {}], payments=payments
    )
    for source in (incremental_source, incremental_source, target):
        Run(spark, source, target).commit()
    assert read_table_values(spark, target, "payments", "status") == [
        "cancelled",
        "cancelled",
        "completed",
    ]
    assert read_table_values(spark, target, "accounts", "account_id") == [1]


def test_reports_accept_caller_supplied_dataframes(spark):
    payments_df = spark.createDataFrame(
        make_arrow_table("payments", [{"paid_at": NOON, "payment_id": 1}] * 2)
    )
    assert values(
        monthly_payment_income(spark, Bank.of_frames(payments=payments_df)),
        "completed_total",
    ) == [10]


def test_only_short_lived_intermediates_are_deleted(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:"))

    retained_file = get_first_input_file(materialize(spark.range(3)))
    with short_lived_intermediates():
        temp_file = get_first_input_file(materialize(spark.range(3)))
        assert temp_file.exists()
    assert retained_file.exists()
    assert not temp_file.parent.exists()


def test_shared_path_on_cluster_uses_checkpoint_dir_without_local_fallback():
    def make_cluster_session_stub(settings: dict) -> SimpleNamespace:
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=spark_context)

    assert new_shared_path(
        make_cluster_session_stub({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/b")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_path(make_cluster_session_stub({}), "x")
