"""Tests for the rows scanned to compute delivery counts and for edge-case inputs."""

from bankspark.plans.quality.deliveries import ingest_feeds
from bankspark.session import session_settings
from bankspark.sources.run import Run, read_feeds
from tests.support import write_extracts


def ingest_payments(spark, delivery_dir, target: str, payments: list[dict]):
    source = write_extracts(delivery_dir, payments=payments)
    feeds = {"payments": read_feeds(spark, source)["payments"]}
    return ingest_feeds(
        Run(spark, source, target, with_feeds=False), delivery_dir.name, feeds
    )


def count_scanned_rows(df) -> int:
    """Execute the query and sum the output rows of its Parquet scans, including those in subqueries."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    subqueries = plan.subqueriesAll()
    plans = [plan, *map(subqueries.apply, range(subqueries.size()))]
    leaves = [
        nodes.apply(i)
        for nodes in (root.collectLeaves() for root in plans)
        for i in range(nodes.size())
    ]
    return sum(
        leaf.metrics().apply("numOutputRows").value()
        for leaf in leaves
        if "Scan parquet" in leaf.nodeName()
    )


def test_counts_scan_each_stored_row_once(spark, tmp_path, target):
    ingest_payments(
        spark, tmp_path / "may", target, [{"payment_id": n} for n in range(0, 200, 2)]
    )
    counts = ingest_payments(
        spark, tmp_path / "june", target, [{"payment_id": n} for n in (7, 8, 300)]
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert count_scanned_rows(counts) == 3 + 102
    assert counts.collect() == [(2, "payments", 3, 2, 1, 102, 1020)]


def test_counts_handle_empty_deliveries_duplicates_and_nulls(spark, tmp_path, target):
    def ingest_and_count(name: str, *payments: tuple) -> tuple:
        rows = [
            {"payment_id": payment_id, "amount": amount}
            for payment_id, amount in payments
        ]
        return ingest_payments(spark, tmp_path / name, target, rows).first()[2:]

    assert ingest_and_count("blank", (None, None), (5, None), (5, None)) == (
        3,
        2,
        0,
        2,
        None,
    )
    assert ingest_and_count("empty") == (0, 0, 0, 2, None)
    assert ingest_and_count("odd", (None, 1), (4, 2), (4, 3), (5, 9)) == (4, 2, 2, 4, 5)
    assert ingest_and_count("blank-again", (6, None)) == (1, 1, 0, 5, 5)
