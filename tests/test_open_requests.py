"""Tests that jobs which compare requests with each other scan the request queue only once."""

from bankspark.plans import requests
from tests.support import read_table_values, values


def test_fee_payments_scan_queue_once_and_deduplicate_requests(
    spark, extracts, target, files_scanned
):
    payment = {
        "request_type": "fee_payment",
        "request_id": 1,
        "fee_id": 1,
        "amount": 40,
        "pay_method": "cash",
    }
    source = extracts(
        fees=[{}],
        requests=[payment, payment, {**payment, "request_id": 2, "fee_id": None}],
    )
    receipts_df = requests.process_payments(spark, source, target)
    assert files_scanned.count(f"{source}/requests.parquet") == 1
    assert values(receipts_df, "outcome") == ["recorded", "missing_value"]


def test_rekeys_scan_queue_once_and_deduplicate_requests(
    spark, extracts, target, files_scanned
):
    rekey = {
        "request_type": "rekey",
        "request_id": 1,
        "customer_id": 1,
        "new_customer_id": 9,
    }
    source = extracts(
        customers=[{}],
        requests=[rekey, rekey, {**rekey, "request_id": 2, "customer_id": None}],
    )
    requests.cascade_rekey(spark, source, target)
    assert files_scanned.count(f"{source}/requests.parquet") == 1
    assert read_table_values(spark, target, "rekey_receipts", "outcome") == [
        "rekeyed",
        "unknown_customer",
    ]
