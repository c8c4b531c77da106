from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from bankspark.functions.dates import BUSINESS_DATE
from bankspark.plans import maintenance
from bankspark.sources.manifest import Manifest
from tests.support import assert_equals_sql, read_table_values


@pytest.fixture
def stop_at_second_commit(monkeypatch):
    original_publish = Manifest.publish

    def publish_or_interrupt(manifest, *args):
        if manifest.version == 2:
            monkeypatch.undo()
            raise InterruptedError
        original_publish(manifest, *args)

    monkeypatch.setattr(Manifest, "publish", publish_or_interrupt)


def test_daily_schedule_resumes_from_first_incomplete_day(
    spark, extracts, target, stop_at_second_commit
):
    prior_year_timestamps = [
        datetime(2024, 6, 29) + timedelta(days) for days in range(4)
    ]
    source = extracts(
        loans=[{"remaining": 0}],
        accounts=[{"balance": -1}],
        cards=[{"status": "active", "expires_on": BUSINESS_DATE}],
        payments=[{"status": "pending", "paid_at": ts} for ts in prior_year_timestamps],
        row_changes=[
            {"entity": "payment", "old_status": "initial", "changed_at": ts}
            for ts in prior_year_timestamps
        ],
    )
    with pytest.raises(InterruptedError):
        maintenance.run_daily_schedule(spark, source, target)
    assert set(read_table_values(spark, target, "daily_log", "run_on")) == {
        BUSINESS_DATE
    }
    assert read_table_values(spark, target, "payments", "status") == [
        "overdue",
        "pending",
        "pending",
        "pending",
    ]
    assert read_table_values(spark, target, "cards", "status") == ["active"]

    log_df = maintenance.run_daily_schedule(spark, source, target)
    assert_equals_sql(log_df.toArrow(), maintenance.run_daily_schedule, source)
    assert read_table_values(spark, target, "payments", "status") == [
        "overdue",
        "overdue",
        "overdue",
        "pending",
    ]
    assert read_table_values(spark, target, "row_changes", "change_id") == [4]
    statuses = [
        read_table_values(spark, target, table, "status")
        for table in ("loans", "accounts", "cards")
    ]
    assert statuses == [["paid_off"], ["blocked"], ["expired"]]


def test_monthly_schedule_does_not_repeat_bills_or_renewals_on_retry(
    spark, extracts, target, stop_at_second_commit
):
    source = extracts(
        fees=[{"active": True}],
        cards=[{"status": "active", "expires_on": date(2010, 1, 1)}],
    )
    with pytest.raises(InterruptedError):
        maintenance.run_monthly_schedule(spark, source, target)
    log_df = maintenance.run_monthly_schedule(spark, source, target)

    months = [date(2025, 7, 1), date(2025, 8, 1)]
    assert_equals_sql(log_df.toArrow(), maintenance.run_monthly_schedule, source)
    assert read_table_values(
        spark, target, "fee_bills", "bill_id", "cutoff_on"
    ) == list(enumerate(months, 1))
    assert read_table_values(spark, target, "cards", "expires_on", "status") == [
        (date(2016, 1, 1), "expired")
    ]
    assert (
        read_table_values(spark, target, "pending_fee_report", "snapshot_on") == months
    )


def test_card_on_expiry_date_is_expired_by_monthly_job_but_not_daily_job(
    spark, extracts
):
    cards = [
        {"status": "active", "expires_on": day}
        for day in (BUSINESS_DATE, date(2022, 6, 30), date(2024, 2, 29))
    ]
    source = extracts(cards=cards)
    assert (
        maintenance.daily_card_maintenance(spark, source)
        .filter("card_id = 1")
        .first()
        .new_status
        == "active"
    )
    renewals = (
        maintenance.renew_and_expire_cards(spark, source).orderBy("card_id").collect()
    )
    assert [(card.new_expires_on, card.new_status) for card in renewals[1:]] == [
        (BUSINESS_DATE, "expired"),
        (date(2027, 2, 28), "active"),
    ]


def test_interest_is_credited_once_a_month(spark, extracts, target):
    source = extracts(
        accounts=[{"account_type": "investment", "status": "active", "balance": 100}]
    )
    for day in (date(2025, 6, 1), date(2025, 6, 30), date(2025, 7, 1)):
        maintenance.apply_investment_interest(
            spark, source, target, rate=Decimal("0.1"), as_of=day
        )
    assert read_table_values(spark, target, "accounts", "balance") == [121]


def test_negative_rate_is_rejected_before_any_commit(spark, extracts, target):
    with pytest.raises(ValueError, match="must not be negative"):
        maintenance.apply_investment_interest(
            spark, extracts(), target, rate=Decimal("-0.01")
        )
    assert Manifest.published(spark, target) is None


def test_new_snapshot_preserves_previous_snapshots(spark, extracts, target):
    source = extracts(fees=[{}], payments=[{}])
    days = [date(2025, 5, 31), BUSINESS_DATE]
    for day in days:
        assert (
            maintenance.monthly_report_snapshots(spark, source, target, as_of=day)
            .first()
            .snapshot_on
            == day
        )
    assert read_table_values(
        spark, target, "fee_total_report", "snapshot_on", "bank_fee_total"
    ) == [(day, 100) for day in days]
