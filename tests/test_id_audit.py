"""Tests that the ID audit limits task size and counts each invalid reference exactly once."""

from bankspark.plans.quality import id_usage_audit, ids
from bankspark.session import session_settings
from tests.support import assert_equals_sql, collect_shuffle_metrics

NO_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}


def test_valid_references_are_not_shuffled(spark, extracts):
    orphan_row = {"movement_id": 900, "card_id": 7}
    source = extracts(
        customers=[{}],
        accounts=[{}],
        cards=[{}],
        card_movements=[{}] * 50 + [orphan_row, orphan_row],
    )
    with session_settings(spark, NO_AQE_CONF):
        audit = id_usage_audit(spark, source)
        assert (
            sum(
                shuffle.rows
                for shuffle in collect_shuffle_metrics(audit)
                if "column_name" in shuffle.columns
            )
            == 2
        )
        assert ("cards", 1, 1, 0, 0, 0, 1) in audit.collect()


def test_partition_count_scales_with_id_count(spark, extracts, monkeypatch):
    monkeypatch.setattr(ids, "IDS_PER_TASK", 10)
    with session_settings(spark, NO_AQE_CONF):
        shuffles = collect_shuffle_metrics(
            id_usage_audit(spark, extracts(customers=[{}] * 90))
        )
    assert max(shuffle.rows / shuffle.partitions for shuffle in shuffles) == 10


def test_audit_includes_empty_referenced_tables(spark, extracts):
    source = extracts(payments=[{"account_id": -1}])
    audit = id_usage_audit(spark, source).toArrow()
    assert sorted(audit["table_name"].to_pylist()) == [
        "accounts",
        "customers",
        "payments",
    ]
    assert_equals_sql(audit, id_usage_audit, source)
