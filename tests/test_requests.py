"""Tests for request jobs using handwritten batches. All names, emails and identity numbers are synthetic."""

import hashlib
import re
from datetime import date, datetime

import pytest

from bankspark.plans import requests
from bankspark.plans.requests.intake import RequestRefusedError
from bankspark.sources.manifest import Manifest
from bankspark.sources.run import GENERATED_ID_OFFSET
from tests.support import NOON, read_table_values, values, write_extracts

DUE_DATE = date(2025, 7, 1)


def make_requests(request_type: str, *overrides: dict, **defaults) -> list[dict]:
    return [
        {"request_type": request_type, **defaults, **override} for override in overrides
    ]


def test_cash_payments(spark, extracts):
    batch = make_requests(
        "cash_payment",
        {},
        {"description": "😀" * 120},
        {"description": None, "amount": 0},
        {"description": " " * 121, "amount": 0},
        {"amount": 0, "account_id": 9},
        {"account_id": 9},
        {"request_id": 1},
        account_id=1,
        amount=5,
        description="",
    )
    source = extracts(
        requests=batch,
        accounts=[{"customer_id": 4, "status": "closed"}],
        payments=[{"payment_id": 70}],
    )
    receipts_df = requests.record_cash_payments(spark, source)
    assert values(
        receipts_df, "outcome", "customer_id", "amount", "paid_at", "payment_id"
    ) == [
        ("recorded", 4, 5, NOON, GENERATED_ID_OFFSET + 71),
        ("recorded", 4, 5, NOON, GENERATED_ID_OFFSET + 72),
        *[
            (reason, *[None] * 4)
            for reason in ("missing_value", "too_long", "bad_amount", "unknown_account")
        ],
    ]
    first_ref, second_ref, *refused_refs = values(receipts_df, "reference")
    assert (
        first_ref != second_ref
        and re.fullmatch("PAY-[1-9]{36}", first_ref)
        and refused_refs == [None] * 4
    )


def test_existing_payment_reference_is_not_reused(spark, extracts, tmp_path):
    tables = {
        "requests": make_requests(
            "cash_payment", {}, {}, account_id=1, amount=5, description=""
        ),
        "accounts": [{}],
    }
    existing_ref, unused_ref = values(
        requests.record_cash_payments(spark, extracts(**tables)), "reference"
    )
    collision_source = write_extracts(
        tmp_path / "clash", payments=[{"reference": existing_ref}], **tables
    )
    replacement_ref, unchanged_ref = values(
        requests.record_cash_payments(spark, collision_source), "reference"
    )
    assert (
        replacement_ref not in (existing_ref, unused_ref)
        and unchanged_ref == unused_ref
    )


@pytest.mark.parametrize(
    ("require_full", "statuses"),
    [
        (False, ["pending", "paid", "paid", "paid"]),
        (True, ["pending", "pending", "paid", "paid"]),
    ],
)
def test_pending_fee_settlement_respects_require_full(
    spark, extracts, require_full, statuses
):
    batch = make_requests(
        "fee_payment",
        {"amount": 1},
        {"amount": 100},
        {"amount": 100},
        fee_id=1,
        pay_method="",
    )
    receipts_df = requests.process_payments(
        spark, extracts(requests=batch, fees=[{}]), require_full=require_full
    )
    assert values(receipts_df, "status_before", "status_after") == list(
        zip(statuses, statuses[1:])
    )


def test_references_continue_from_latest_payment(spark, extracts):
    payments = [
        {"reference": reference}
        for reference in ("PAY5000", "pay999", "PAY7 ", "WEB009", "PAY-123")
    ]
    batch = make_requests(
        "reference",
        *[{"reference": prefix} for prefix in ("PAY", "web", "Pay", "ATM", "PAY-")]
    )
    references_df = requests.next_payment_references(
        spark, extracts(payments=payments, requests=batch)
    )
    assert values(references_df, "new_reference") == [
        "PAY1000",
        "WEB010",
        "PAY1001",
        "ATM001",
        None,
    ]


def test_one_fixed_discount_per_card_and_day(spark, extracts):
    next_day = {"requested_at": datetime(2025, 6, 16)}
    batch = make_requests(
        "fixed_discount",
        {"amount": -1},
        {"amount": 500},
        {"fee_id": 2},
        next_day,
        fee_id=1,
        amount=25,
    )
    receipts_df = requests.apply_fixed_discounts(
        spark, extracts(requests=batch, fees=[{"active": True}] * 2)
    )
    assert values(receipts_df, "outcome", "net_amount", "percent_off") == [
        ("bad_amount", None, None),
        ("waived", 0, 100),
        ("already_discounted", None, None),
        ("applied", 75, 25),
    ]


def test_any_new_card_is_refused_at_active_card_limit(spark, extracts):
    batch = make_requests(
        "new_card", {"status": "inactive"}, {}, {"status": "inactive"}, account_id=1
    )
    source = extracts(requests=batch, accounts=[{}], cards=[{"status": "active"}] * 2)
    receipts_df = requests.screen_new_cards(spark, source)
    assert values(receipts_df, "active_before", "outcome") == [
        (2, "accepted"),
        (2, "accepted"),
        (3, "limit_reached"),
    ]


def test_refused_onboarding_does_not_reserve_unique_keys(spark, extracts):
    batch = make_requests(
        "onboard",
        {"email": "a@bank.example", "document_no": "DOC-00001", "account_id": 9},
        {"email": "a@bank.example", "document_no": " DOC-00001 "},
        {"email": " A@BANK.example", "document_no": "DOC-00002"},
        {"email": "b@bank.example", "document_no": "doc-00002"},
        full_name="Test Person",
        card_type="classic",
        account_id=1,
        amount=1,
        due_on=DUE_DATE,
    )
    lookups = [{"code": "classic", "kind": "card_type"}]
    source = extracts(
        requests=batch, accounts=[{}], customers=[{"customer_id": 40}], lookups=lookups
    )
    receipts_df = requests.onboard_customers(spark, source)
    assert values(receipts_df, "outcome", "customer_id", "last_four") == [
        ("unknown_reference", None, None),
        ("onboarded", 41, "0001"),
        ("duplicate", None, None),
        ("onboarded", 42, "0002"),
    ]
    assert (
        values(receipts_df, "card_token")[1]
        == hashlib.sha256(b"412025-06-15").hexdigest()
    )


def test_deletion_keeps_debtors_and_cards_linked_only_by_second_account(
    spark, extracts, target
):
    source = extracts(
        requests=make_requests(
            "delete_customer",
            {"customer_id": 1},
            {"customer_id": 2},
            {"customer_id": 3},
        ),
        customers=[{}, {}],
        accounts=[{"customer_id": 1}, {"customer_id": 2}],
        loans=[{"account_id": 2, "remaining": 1}],
        cards=[{"customer_id": 2, "account_id": 2, "second_account_id": 1}],
    )
    requests.delete_customers(spark, source, target)
    assert read_table_values(spark, target, "customers", "customer_id") == [2]
    assert read_table_values(
        spark, target, "cards", "card_id", "second_account_id"
    ) == [(1, None)]
    refused = read_table_values(
        spark, target, "refused_requests", "request_id", "reason"
    )
    assert refused == [(2, "has_debt"), (3, "unknown_customer")]


def test_deleted_row_is_not_reinserted_by_later_batch(
    spark, extracts, tmp_path, target
):
    payments = [{"customer_id": 1}, {"customer_id": 2}]
    batch = make_requests("delete_customer", {"customer_id": 1})
    requests.delete_customers(
        spark,
        extracts(requests=batch, customers=[{}, {}], payments=payments[:1]),
        target,
    )
    requests.process_payments(
        spark, write_extracts(tmp_path / "later", payments=payments), target
    )
    assert read_table_values(spark, target, "payments", "customer_id") == [2]


def test_refused_rekeys_are_logged_with_reasons(spark, extracts, target):
    id_pairs = [(1, 10), (2, 10), (3, 1), (4, None), (9, 11), (3, 12)]
    batch = make_requests(
        "rekey",
        *[
            {"customer_id": old_id, "new_customer_id": new_id}
            for old_id, new_id in id_pairs
        ]
    )
    requests.cascade_rekey(spark, extracts(requests=batch, customers=[{}] * 4), target)
    assert read_table_values(spark, target, "customers", "customer_id") == [2, 3, 4, 10]
    reasons = read_table_values(spark, target, "refused_requests", "reason")
    assert reasons == [
        "conflict",
        "id_taken",
        "missing_value",
        "unknown_customer",
        "conflict",
    ]


def test_later_batch_is_validated_against_committed_state(
    spark, extracts, tmp_path, target
):
    batch = make_requests(
        "open_account",
        {},
        {},
        {"account_type": "checking"},
        customer_id=1,
        account_type="savings",
    )
    requests.screen_new_accounts(
        spark, extracts(requests=batch[:1], customers=[{}]), target
    )
    receipts_df = requests.screen_new_accounts(
        spark, write_extracts(tmp_path / "later", requests=batch), target
    )
    assert values(receipts_df, "outcome") == ["opened", "has_type", "opened"]
    assert read_table_values(spark, target, "accounts", "account_type") == [
        "savings",
        "checking",
    ]


def test_strict_mode_commits_nothing_if_any_request_is_refused(spark, extracts, target):
    source = extracts(
        requests=make_requests(
            "dated_fee", {"card_id": 1}, {"card_id": 2}, amount=5, due_on=DUE_DATE
        ),
        cards=[{}],
    )
    with pytest.raises(RequestRefusedError, match="dated_fee request 2: unknown_card"):
        requests.issue_fees_with_dated_discount(spark, source, target, strict=True)
    assert Manifest.published(spark, target) is None
