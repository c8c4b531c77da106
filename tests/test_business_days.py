"""Tests for the business day close on hand-built data: Sunday 29 June, Monday 30 June and Tuesday 1 July 2025."""

from datetime import date, datetime
from functools import wraps

import pytest
from pyspark.sql.functions import lit

from bankspark.plans import quality, requests, rules
from bankspark.plans.maintenance import business_days, close_business_days
from bankspark.plans.maintenance.business_days import DayAlreadyClosed, steps_due
from bankspark.sources.manifest import Manifest
from bankspark.sources.run import Run
from tests.support import (
    NOON,
    read_published_tables,
    read_table_values,
    values,
    write_extracts,
)

SUNDAY = date(2025, 6, 29)
MONDAY = date(2025, 6, 30)
TUESDAY = date(2025, 7, 1)


def at_noon(day: date) -> datetime:
    return datetime.combine(day, NOON.time())


def close(spark, source: str, target: str, *days: date):
    return close_business_days(
        spark, source, target, first_day=days[0], last_day=days[-1]
    )


def test_weekly_and_monthly_jobs_are_due_on_scheduled_days():
    assert list(steps_due(MONDAY))[-3:] == [
        "reset_negative_accounts",
        "card_expiry_notices",
        "run_daily_schedule",
    ]
    monthly_steps = {
        "apply_investment_interest",
        "run_monthly_schedule",
        "monthly_report_snapshots",
    }
    assert steps_due(TUESDAY).keys() - steps_due(SUNDAY).keys() == monthly_steps


def test_interrupted_close_preserves_referential_integrity_without_reusing_ids(
    spark, extracts, tmp_path, target, monkeypatch
):
    monday_source = extracts(
        customers=[{}, {}],
        accounts=[{}, {"customer_id": 2}],
        cards=[{"balance": 100}, {"customer_id": 2, "account_id": 2}],
        fees=[{"active": True}, {"customer_id": 2, "card_id": 2}],
        fee_bills=[{}, {"fee_id": 2}],
        card_movements=[{"movement_id": 5, "amount": 120}],
        requests=[
            {"request_type": "delete_customer", "customer_id": 2},
            {"request_type": "rekey", "customer_id": 1, "new_customer_id": 9},
        ],
    )
    tuesday_source = write_extracts(
        tmp_path / "tuesday",
        payments=[{"fee_id": 1, "amount": 100}, {"customer_id": 2}],
        card_movements=[{"kind": "repayment", "amount": 30}, {"card_id": 2}],
        requests=[
            {
                "request_id": 3,
                "request_type": "open_account",
                "customer_id": 9,
                "account_type": "checking",
            }
        ],
    )
    close(spark, monday_source, target, MONDAY)

    @wraps(rules.post_card_movements)
    def post_and_interrupt(*args) -> None:
        rules.post_card_movements(*args)
        raise KeyboardInterrupt

    steps = [
        post_and_interrupt if step is rules.post_card_movements else step
        for step in business_days.DAILY_STEPS
    ]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(business_days, "DAILY_STEPS", steps)
        close(spark, tuesday_source, target, TUESDAY)
    totals_df = close(spark, tuesday_source, target, MONDAY, TUESDAY)

    assert [
        tuple(row[1:]) for row in totals_df.collect() if row.closed_on == TUESDAY
    ] == [
        ("accounts", 2, 0, 3, 1, 0, 0),
        ("card_movements", 2, 150, 5, 1, 0, 1),
        ("cards", 1, 10, 2, 1, 0, 0),
        ("customers", 1, None, 9, 2, 0, 0),
        ("fee_bills", 2, 200, 3, 1, 0, 0),
        ("fees", 1, 100, 2, 1, 0, 0),
        ("payments", 1, 100, 2, 1, 1, 1),
        ("requests", 3, None, 3, 0, 0, 0),
    ]
    assert totals_df.filter("table_name = 'cards'").first() == (
        MONDAY,
        "cards",
        1,
        100,
        2,
        1,
        0,
        0,
    )
    assert read_table_values(spark, target, "fees", "customer_id", "status") == [
        (9, "paid")
    ]
    assert (
        quality.orphan_rows(spark, target)
        .filter("endswith(column_name, '_id')")
        .isEmpty()
    )
    version = Manifest.published(spark, target).version
    close(spark, tuesday_source, target, TUESDAY)
    assert Manifest.published(spark, target).version == version


def test_close_ingests_rows_by_day_and_skips_completed_steps(
    spark, extracts, tmp_path, target, monkeypatch
):
    timestamps = [
        NOON,
        None,
        at_noon(SUNDAY),
        datetime(2025, 6, 30),
        at_noon(TUESDAY),
        datetime(2025, 9, 1),
    ]
    source = extracts(payments=[{"paid_at": ts} for ts in timestamps])
    id_snapshots = []
    interrupt_flags = [False, True]

    def record_payment_ids(*args) -> None:
        id_snapshots.append(
            sorted(
                row[0]
                for row in read_published_tables(spark, target)["payments"].elements()
            )
        )

    def interrupt_once(*args) -> None:
        if interrupt_flags and interrupt_flags.pop(0):
            raise KeyboardInterrupt

    monkeypatch.setattr(
        business_days,
        "steps_due",
        lambda day: {"look": record_payment_ids, "stop": interrupt_once},
    )
    with pytest.raises(KeyboardInterrupt):
        close(spark, source, target, SUNDAY, TUESDAY)
    assert values(close(spark, source, target, SUNDAY, TUESDAY), "rows_stored") == [
        3,
        4,
        6,
    ]
    assert id_snapshots == [[1, 2, 3], [1, 2, 3, 4], [1, 2, 3, 4, 5, 6]]
    assert len(Manifest.published(spark, target).finished) == 3

    with pytest.raises(DayAlreadyClosed, match="with a later day"):
        close(
            spark,
            write_extracts(tmp_path / "forgotten", payments=[{"payment_id": 7}]),
            target,
            TUESDAY,
        )
    with pytest.raises(DayAlreadyClosed, match="cannot close after 2025-07-01"):
        close(spark, source, target, date(2025, 6, 28))


def test_unblocked_card_is_blocked_again_only_after_new_withdrawal(
    spark, extracts, tmp_path, target
):
    def apply_blocks_and_get_statuses(source: str) -> list[str]:
        rules.withdrawal_velocity_blocks(spark, source, target, limit=2)
        return read_table_values(spark, target, "cards", "status")

    assert apply_blocks_and_get_statuses(
        extracts(cards=[{}], card_movements=[{}, {}])
    ) == ["blocked"]
    run = Run(spark, target, target)
    run.merge("cards", run.bank.cards(), "card_id", status=lit("active"))
    run.commit()
    assert apply_blocks_and_get_statuses(target) == ["active"]
    assert apply_blocks_and_get_statuses(
        write_extracts(tmp_path / "later", card_movements=[{"movement_id": 3}])
    ) == ["blocked"]


def test_rejected_payment_is_not_credited_to_a_bill(spark, extracts, target):
    request_without_method = {"request_type": "fee_payment", "fee_id": 1, "amount": 5}
    requests.process_payments(
        spark,
        extracts(fees=[{}], fee_bills=[{}], requests=[request_without_method]),
        target,
    )
    assert rules.credit_fee_bills(spark, target, target).isEmpty()
