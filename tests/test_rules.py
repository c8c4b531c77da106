import json
from datetime import timedelta

from bankspark.plans import reports, rules
from tests.support import NOON, read_table_values, values, write_extracts


def test_velocity_window_bounds_are_inclusive(spark, extracts):
    def make_withdrawals(card_id: int, last_offset: timedelta) -> list[dict]:
        return [{"card_id": card_id}] * 6 + [
            {"card_id": card_id, "ts": NOON + last_offset}
        ]

    day = timedelta(hours=24)
    movements = (
        make_withdrawals(1, day)
        + make_withdrawals(2, day + timedelta(microseconds=1))
        + make_withdrawals(3, timedelta(0))
    )
    source = extracts(cards=[{}] * 3, card_movements=movements)
    blocked_df = rules.withdrawal_velocity_blocks(spark, source)
    assert values(
        blocked_df, "card_id", "blocked_at", "peak_count", "first_full_day"
    ) == [
        (1, NOON + day, 7, None),
        (3, NOON, 7, NOON.date()),
    ]
    assert values(
        rules.withdrawal_velocity_blocks(spark, source, calendar_day=True), "card_id"
    ) == [3]


def test_rejected_payments_are_included_unless_completed_only(spark, extracts):
    payments = [
        {"fee_id": 1, "amount": 60, "status": status}
        for status in ("completed", "rejected")
    ]
    source = extracts(customers=[{}], cards=[{}], fees=[{}], payments=payments)
    assert values(
        rules.settle_covered_fees(spark, source),
        "settling_payment_id",
        "completed_total",
    ) == [(2, 60)]
    assert rules.settle_covered_fees(spark, source, completed_only=True).isEmpty()
    assert values(
        reports.customer_fee_balance(spark, source, completed_only=True), "balance"
    ) == [40]


def test_require_full_leaves_partially_paid_bills_pending(spark, extracts):
    payment = {"request_type": "fee_payment", "fee_id": 1, "amount": 40}
    source = extracts(
        requests=[payment], fee_bills=[{"amount_paid": 59}, {"amount_paid": 60}]
    )
    assert values(
        rules.credit_fee_bills(spark, source, require_full=True), "new_status"
    ) == ["pending", "paid"]


def test_posting_resumes_from_closing_balance(spark, extracts, tmp_path, target):
    movements = [{"amount": 60}, {"amount": 60}, {"amount": 30}]
    rules.post_card_movements(
        spark, extracts(cards=[{"balance": 100}], card_movements=movements[:1]), target
    )
    postings_df = rules.post_card_movements(
        spark, write_extracts(tmp_path / "later", card_movements=movements), target
    )
    assert values(postings_df, "outcome", "balance_after") == [
        ("posted", 40),
        ("refused", 40),
        ("posted", 10),
    ]
    assert read_table_values(spark, target, "cards", "balance") == [10]


def test_late_arriving_change_does_not_overwrite_newer_change(
    spark, extracts, tmp_path, target
):
    def make_row_changes(change_id: int, status: str) -> list[dict]:
        return [
            {
                "change_id": change_id,
                "entity": "account",
                "account_id": 1,
                "new_status": status,
            }
        ]

    rules.cascade_account_status(
        spark, extracts(cards=[{}], row_changes=make_row_changes(5, "closed")), target
    )
    rules.cascade_account_status(
        spark,
        write_extracts(tmp_path / "late", row_changes=make_row_changes(4, "blocked")),
        target,
    )
    assert read_table_values(spark, target, "cards", "status") == ["closed"]
    rules.cascade_account_status(
        spark,
        write_extracts(tmp_path / "new", row_changes=make_row_changes(6, "inactive")),
        target,
    )
    assert read_table_values(spark, target, "cards", "status") == ["inactive"]


def test_audit_details_include_explicit_null_for_unknown_status(spark, extracts):
    source = extracts(
        lookups=[{"code": "blocked", "kind": "status", "title": "Blocked"}],
        row_changes=[
            {
                "entity": "card",
                "card_id": 3,
                "old_status": "lost",
                "new_status": "blocked",
            }
        ],
    )
    (details,) = values(rules.audit_status_changes(spark, source), "details")
    assert json.loads(details) == {"old_status": None, "new_status": "Blocked"}
