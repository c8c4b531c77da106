"""Tests for scan counts and edge cases in cascading deletes and rekeys."""

from bankspark.plans.cascades import cascade_delete, rekey_with_dependents
from bankspark.sources.manifest import Manifest
from bankspark.sources.run import Run
from tests.support import table_to_multiset, make_df, read_table_values


def test_delete_scans_table_once_to_match_and_once_to_rewrite(
    spark, extracts, target, files_scanned
):
    source = extracts(
        cards=[{}, {}], card_movements=[{}, {"card_id": 2}, {}], fees=[{"card_id": 2}]
    )
    run = Run(spark, source, target)
    cascade_delete(run, "cards", make_df(spark, "card_id long", [(1,)]))
    run.commit()
    assert files_scanned.count(f"{source}/card_movements.parquet") == 2
    assert read_table_values(spark, target, "card_movements", "movement_id") == [2]
    assert read_table_values(spark, target, "id_marks", "table_name", "highest_id") == [
        ("card_movements", 3),
        ("cards", 1),
    ]
    assert Manifest.published(spark, target).tables["fees"].paths == [
        f"file:{source}/fees.parquet"
    ]


def test_rekey_scans_table_once_to_log_and_once_to_rewrite(
    spark, extracts, target, files_scanned
):
    source = extracts(
        customers=[{}, {}], payments=[{}, {"customer_id": 2}], fees=[{"customer_id": 2}]
    )
    run = Run(spark, source, target)
    rekey_with_dependents(
        run, "customers", make_df(spark, "old_id long, new_id long", [(1, 9)])
    )
    run.commit()
    assert files_scanned.count(f"{source}/payments.parquet") == 2
    assert read_table_values(spark, target, "payments", "customer_id") == [9, 2]
    assert Manifest.published(spark, target).tables["fees"].paths == [
        f"file:{source}/fees.parquet"
    ]


def test_cascades_handle_null_keys_duplicates_and_optional_foreign_keys(
    spark, extracts, target
):
    payments = [
        {"payment_id": None},
        *[{"payment_id": 5}] * 2,
        {"payment_id": 6, "customer_id": None, "account_id": 2},
    ]
    cards = [{"account_id": 2, "second_account_id": 1}]
    run = Run(
        spark,
        extracts(customers=[{}], accounts=[{}, {}], cards=cards, payments=payments),
        target,
    )

    def count_payment_keys() -> dict:
        return table_to_multiset(
            run.bank.table("payments").select("payment_id", "customer_id").toArrow()
        )

    rekey_with_dependents(
        run, "customers", make_df(spark, "old_id long, new_id long", [(1, 9)])
    )
    run.commit()
    assert count_payment_keys() == {(None, 9): 1, (5, 9): 2, (6, None): 1}

    cascade_delete(
        run, "accounts", make_df(spark, "account_id long", [(1,), (1,), (None,)])
    )
    run.commit()
    assert count_payment_keys() == {(None, 9): 1, (6, None): 1}
    assert read_table_values(
        spark, target, "cards", "account_id", "second_account_id"
    ) == [(2, None)]
