"""Tests for analytics with no SQL equivalent, using brute force, error bounds and held-out data."""

import bisect
import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from bankspark.plans import analytics
from bankspark.plans.analytics import segments
from bankspark.plans.analytics.segments import (
    KINDS,
    SHARE_COLUMNS,
    SegmentationQualityError,
    reseed_empty_clusters,
)
from tests.support import NOON, connect_duckdb, values, write_extracts


@pytest.fixture(params=["small", "unruly"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, source):
    exact = connect_duckdb(source).sql(
        """SELECT card_type, date_trunc('month', ts)::DATE, count(DISTINCT card_id), count(DISTINCT customer_id)
        FROM card_movements JOIN cards USING (card_id) GROUP BY ALL"""
    )
    approx_rows = sorted(
        map(tuple, analytics.approx_active_cards_by_month(spark, source).collect())
    )
    for approx_row, exact_row in zip(
        approx_rows, sorted(exact.fetchall()), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_approx_distinct_counts_ignore_row_order_and_duplicates(spark, tmp_path):
    card_ids = list(range(1, 9000))
    estimates = set()
    for name, input_ids in (
        ("once", card_ids),
        ("reversed", card_ids[::-1]),
        ("repeated", card_ids[::7] + card_ids),
    ):
        movements = [
            {"movement_id": card_id, "card_id": card_id} for card_id in input_ids
        ]
        source = write_extracts(
            tmp_path / name, card_movements=movements, cards=[{}] * len(card_ids)
        )
        estimates.add(
            analytics.approx_active_cards_by_month(spark, source).first().card_estimate
        )
    assert list(estimates) == [pytest.approx(len(card_ids), rel=0.05)]


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, source):
    exact = connect_duckdb(source).sql(
        """SELECT card_type, kind, list(amount ORDER BY amount)
        FROM (SELECT DISTINCT * FROM card_movements) JOIN cards USING (card_id) GROUP BY ALL"""
    )
    approx_rows = sorted(
        analytics.approx_movement_amount_quantiles(spark, source).collect()
    )
    for row, (card_type, kind, amounts) in zip(
        approx_rows, sorted(exact.fetchall()), strict=True
    ):
        assert row[:3] == (card_type, kind, len(amounts))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in amounts
            assert (
                bisect.bisect_left(amounts, estimate) / len(amounts) <= quantile + 0.005
            )
            assert (
                bisect.bisect_right(amounts, estimate) / len(amounts)
                >= quantile - 0.005
            )


def test_overdue_model_beats_base_rate_on_held_out_fees(spark, small):
    connection = connect_duckdb(small)
    connection.register("scores", analytics.fee_overdue_model(spark, small).toArrow())
    ((unscored_count, model_mse, baseline_mse),) = connection.sql(
        """WITH settled AS (SELECT *, (status = 'overdue')::INT AS label FROM fees WHERE status IN ('paid', 'overdue'))
        SELECT (SELECT count(*) FROM fees ANTI JOIN scores USING (fee_id) WHERE due_on >= '2025-01-01'),
            avg((overdue_probability - label) ** 2),
            avg(((SELECT avg(label) FROM settled WHERE due_on < '2025-01-01') - label) ** 2)
        FROM scores JOIN settled USING (fee_id)"""
    ).fetchall()
    assert unscored_count == 0
    assert model_mse < 0.9 * baseline_mse


def test_overdue_model_does_not_leak_post_cutoff_data(spark, tmp_path):
    training_fees = [
        {
            "customer_id": n % 4,
            "card_id": n % 4,
            "due_on": date(2024, 1, 1),
            "status": status,
        }
        for n, status in enumerate((["overdue"] * 3 + ["paid"] * 5) * 5)
    ]

    def score_with_status(status: str) -> list[float]:
        held_out_fees = [
            {
                "customer_id": n,
                "card_id": n,
                "status": status,
                "active": status == "paid",
            }
            for n in (0, 3, 99)
        ]
        payments = [{"fee_id": 1, "paid_at": datetime(2025, 1, 1), "status": status}]
        cards = [{"card_id": 0, "status": status, "balance": len(status)}]
        source = write_extracts(
            tmp_path / status,
            fees=training_fees + held_out_fees,
            payments=payments,
            cards=cards,
        )
        return values(analytics.fee_overdue_model(spark, source), "overdue_probability")

    often_late, never_late, new_customer = probabilities = score_with_status("paid")
    assert probabilities == pytest.approx(score_with_status("overdue"))
    assert 0 < never_late < new_customer < often_late < 1


def test_segments_explain_most_of_the_variance(spark, small):
    cards = (
        analytics.card_usage_segments(spark, small)
        .toArrow()
        .to_pandas()
        .set_index("card_id")
        .sort_index()
    )
    shares_sql = ", ".join(f"avg((kind = '{kind}')::INT)" for kind in KINDS)
    exact = connect_duckdb(small).sql(
        f"SELECT count(*), {shares_sql} FROM (SELECT DISTINCT * FROM card_movements WHERE kind IN {KINDS}) "
        "GROUP BY card_id ORDER BY card_id"
    )
    assert cards[["movement_count", *SHARE_COLUMNS]].to_numpy() == pytest.approx(
        exact.df().to_numpy()
    )
    points = cards[SHARE_COLUMNS]
    within_cluster_sse = (
        ((points - points.groupby(cards.segment).transform("mean")) ** 2).sum().sum()
    )
    assert set(cards.segment) == {0, 1, 2, 3}
    assert cards.groupby("segment").purchase_share.mean().is_monotonic_decreasing
    assert within_cluster_sse <= 0.5 * ((points - points.mean()) ** 2).sum().sum()


@pytest.mark.parametrize("distinct_points", [1, 3, 4])
def test_assigns_one_segment_per_distinct_point_up_to_k(
    spark, extracts, distinct_points
):
    kinds = [KINDS[0]] * 200 + list(KINDS[:distinct_points])
    source = extracts(
        card_movements=[
            {"card_id": card_id, "kind": kind} for card_id, kind in enumerate(kinds)
        ]
    )
    segment_sizes = Counter(
        values(analytics.card_usage_segments(spark, source), "segment")
    )
    assert sorted(segment_sizes) == list(range(distinct_points))
    assert max(segment_sizes.values()) == 201


def test_reseeds_empty_and_missing_clusters(spark):
    one_hot_points = [[float(kind == other) for other in KINDS] for kind in KINDS]
    centers = reseed_empty_clusters(
        spark.createDataFrame(one_hot_points, SHARE_COLUMNS), [[0.25] * 4, [9.0] * 4], 4
    )
    assert (
        len(
            {
                tuple(min(centers, key=lambda center: math.dist(center, point)))
                for point in one_hot_points
            }
        )
        == 4
    )


def test_segmentation_raises_on_low_explained_variance(spark, small, monkeypatch):
    monkeypatch.setattr(segments, "STARTS", 2)
    with pytest.raises(
        SegmentationQualityError,
        match=r"4 segments leave 0\.\d+ of the spread, more than 0.01",
    ):
        analytics.card_usage_segments(spark, small, max_unexplained=Decimal("0.01"))


def test_forecast_extrapolates_trend_and_nets_out_scheduled_payments(spark, extracts):
    payments = [
        {"fee_id": fee_id, "amount": slope * month, "paid_at": datetime(2025, month, 5)}
        for month in range(1, 7)
        for fee_id, slope in ((1, 30), (2, 10))
    ]
    payments.append(
        {
            "fee_id": 1,
            "amount": 200,
            "paid_at": datetime(2025, 7, 9),
            "status": "pending",
        }
    )
    source = extracts(
        payments=payments,
        fees=[{"card_id": 1}, {"card_id": 2}],
        cards=[{"branch_code": "br01"}, {}],
    )
    assert sorted(
        map(tuple, analytics.fee_income_forecast(spark, source, months=2).collect())
    ) == [
        ("br01", "classic", date(2025, 7, 1), 210, 200, 10),
        ("br01", "classic", date(2025, 8, 1), 240, 0, 240),
        ("none", "classic", date(2025, 7, 1), 70, 0, 70),
        ("none", "classic", date(2025, 8, 1), 80, 0, 80),
    ]


def test_forecast_beats_naive_last_month_baseline(spark, small):
    connection = connect_duckdb(small)
    connection.register(
        "forecasts",
        analytics.fee_income_forecast(spark, small, as_of=date(2025, 2, 28)).toArrow(),
    )
    ((forecast_mse, baseline_mse),) = connection.sql(
        """WITH income AS (
            SELECT coalesce(branch_code, 'none') AS branch_code, card_type,
                date_trunc('month', paid_at)::DATE AS month_start, sum(amount) AS earned
            FROM (SELECT DISTINCT * FROM payments WHERE status = 'completed')
            JOIN fees USING (fee_id) JOIN cards USING (card_id) GROUP BY ALL
        )
        SELECT avg((forecast - coalesce(actual.earned, 0)) ** 2),
            avg((coalesce(february.earned, 0) - coalesce(actual.earned, 0)) ** 2)
        FROM forecasts LEFT JOIN income actual USING (branch_code, card_type, month_start)
        LEFT JOIN (FROM income WHERE month_start = '2025-02-01') february USING (branch_code, card_type)"""
    ).fetchall()
    assert forecast_mse < baseline_mse


def test_injected_anomalies_get_the_highest_scores(spark, extracts):
    rng = random.Random(0)
    normal_movements = [
        {
            "card_id": card_id,
            "amount": base_amount + rng.randrange(base_amount // 2),
            "ts": NOON - timedelta(day),
        }
        for card_id, base_amount in ((1, 20), (2, 5000), (3, 100))
        for day in range(1, 60)
    ]
    amount_anomaly = [{"card_id": 1, "amount": 5000}]
    timing_anomaly = [{"card_id": 2, "amount": 6000, "ts": NOON.replace(hour=3)}]
    burst_anomaly = [{"card_id": 3, "amount": 120}] * 6
    movements = amount_anomaly + timing_anomaly + burst_anomaly + normal_movements
    source = extracts(card_movements=movements, cards=[{}, {"card_type": "metal"}])
    scored = values(
        analytics.unusual_movement_scores(spark, source, threshold=5),
        "unusual",
        "main_reason",
    )
    assert [reason for _, reason in scored[:8]] == ["amount", "timing", *["burst"] * 6]
    assert [is_unusual for is_unusual, _ in scored] == [True] * 8 + [False] * len(
        normal_movements
    )


def test_every_movement_gets_one_finite_score(spark, unruly):
    scored = values(
        analytics.unusual_movement_scores(spark, unruly), "movement_id", "score"
    )
    expected_ids = (
        connect_duckdb(unruly)
        .sql("SELECT DISTINCT movement_id FROM card_movements ORDER BY 1")
        .fetchall()
    )
    assert [(movement_id,) for movement_id, _ in scored] == expected_ids
    assert all(0 <= score < math.inf for _, score in scored)
