"""Tests of the reports' physical plans, to catch problems that small tables would not otherwise expose."""

import re
from collections import Counter
from functools import partial

import pytest

from bankspark import Bank
from bankspark.model.schemas import FEEDS
from bankspark.plans import reports
from bankspark.plans.quality import orphan_rows
from bankspark.session import session_settings
from bankspark.views import run_sql
from tests.support import get_physical_plan

# Maps each report with sorted output to (sort columns, descending).
REPORT_SORT_ORDERS = {
    "payments_by_customer_branch_method": (["paid_total"], True),
    "past_due_cards_report": (["fee_total", "paid_total"], True),
    "active_card_directory": (["full_name"], False),
    "current_month_billing_detail": (["type_title", "card_number"], False),
}


def get_plan_with_unknown_table_sizes(spark, source: str, report_name: str) -> str:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    bank = Bank.open(session, source)
    bank_without_sizes = Bank(
        {table: partial(bank.table, table) for table in bank.table_names}, FEEDS
    )
    return get_physical_plan(getattr(reports, report_name)(session, bank_without_sizes))


@pytest.mark.parametrize("name", reports.__all__)
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    spark, in_parallel, tiny, name
):
    plan = in_parallel(
        lambda name: get_plan_with_unknown_table_sizes(spark, tiny, name)
    )
    assert not re.search(
        "BroadcastExchange|CartesianProduct|NestedLoop|Python|InPandas|InArrow", plan
    )


def test_lookup_tables_are_broadcast_only_within_size_threshold(
    spark, tiny, monkeypatch
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastExchange" in get_physical_plan(
            reports.discounted_fee_amounts(spark, tiny)
        )
        monkeypatch.setattr("bankspark.sources.bank.MAX_BROADCAST_BYTES", 100)
        assert "BroadcastExchange" not in get_physical_plan(
            reports.discounted_fee_amounts(spark, tiny)
        )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(reports.completed_payments_by_card_type(spark, tiny))
    (scan,) = [line for line in plan.splitlines() if "payments.parquet" in line]
    assert "EqualTo(status,completed)" in scan
    assert (
        "ReadSchema: struct<payment_id:bigint,fee_id:bigint,amount:decimal(18,2),status:string>"
        in scan
    )


@pytest.mark.parametrize("name", ["leaderboards", "latest_applied_discounts"])
def test_top_n_reports_apply_window_group_limit_before_shuffle(spark, tiny, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(getattr(reports, name)(spark, tiny)),
    )


@pytest.mark.parametrize("name", REPORT_SORT_ORDERS)
def test_sorted_reports_return_rows_in_order(spark, tiny, name):
    columns, descending = REPORT_SORT_ORDERS[name]
    sort_keys = [
        [row[column] for column in columns]
        for row in getattr(reports, name)(spark, tiny).collect()
    ]
    sort_keys = [key for key in sort_keys if None not in key]
    assert len(sort_keys) > 1
    assert sort_keys == sorted(sort_keys, reverse=descending)


def test_deduplication_and_join_on_same_key_share_one_shuffle(spark, tiny):
    plan = get_plan_with_unknown_table_sizes(spark, tiny, "payment_status_timeline")
    assert len(re.findall("Exchange hashpartitioning", plan)) == 3


@pytest.mark.parametrize(
    ("view", "tables"),
    [
        ("top_cards_by_opening_amount", ["cards"]),
        ("top_customers_by_fees", ["customers", "fees"]),
        ("top_customers_by_rejections", ["customers", "payments"]),
        ("card_status_names", ["cards", "lookups"]),
    ],
)
def test_view_scans_only_required_tables(spark, tiny, view, tables):
    plan = get_physical_plan(run_sql(spark, tiny, f"SELECT * FROM {view}"))
    assert sorted(re.findall(r"/(\w+)\.parquet", plan)) == tables


def test_orphan_check_joins_missing_ids_without_shuffling_child_rows(spark, tiny):
    plan = get_physical_plan(orphan_rows(spark, tiny))
    scan_counts = Counter(re.findall(r"/(\w+)\.parquet", plan))
    assert (
        scan_counts["card_movements"],
        scan_counts["accounts"],
        scan_counts["cards"],
    ) == (1, 1, 2)
    assert len(re.findall("Exchange hashpartitioning", plan)) == 1
