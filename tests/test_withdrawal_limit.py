"""Tests for the withdrawal velocity limit across incremental warehouse loads."""

import random
from datetime import timedelta

from bankspark.plans import rules
from bankspark.plans.rules import movements
from tests.support import (
    NOON,
    assert_equals_sql,
    read_table_values,
    values,
    write_extracts,
)


def make_withdrawal(movement_id: int, offset_hours: int, card: int = 1) -> dict:
    return {
        "movement_id": movement_id,
        "card_id": card,
        "ts": NOON + timedelta(hours=offset_hours),
    }


def test_overlapping_incremental_loads_match_full_recompute(spark, tmp_path, target):
    # Start with blocked cards so that every run reports the same old status.
    rng = random.Random(0)
    cards = [{"status": "blocked"}] * 12
    rows = [
        make_withdrawal(movement_id, 2 * rng.randrange(120), rng.randint(1, 13))
        for movement_id in range(520)
    ]
    rng.shuffle(rows)
    for start, end in [(0, 300), (280, 480), (470, 500), (495, 520)]:
        incremental_source = write_extracts(
            tmp_path / f"delivery-{end}", cards=cards, card_movements=rows[start:end]
        )
        cumulative_source = write_extracts(
            tmp_path / f"all-{end}", cards=cards, card_movements=rows[:end]
        )
        blocked = rules.withdrawal_velocity_blocks(
            spark, incremental_source, target
        ).toArrow()
        assert blocked.num_rows > 0
        assert_equals_sql(blocked, rules.withdrawal_velocity_blocks, cumulative_source)


def test_late_arriving_withdrawal_reprocesses_only_nearby_withdrawals(
    spark, extracts, tmp_path, target, monkeypatch
):
    nearby_rows = [
        make_withdrawal(1, -30),
        make_withdrawal(2, 20),
        make_withdrawal(3, 24),
    ]
    unaffected_rows = [
        make_withdrawal(4, -48),
        make_withdrawal(5, 48),
        make_withdrawal(6, 0, card=2),
    ]
    source = extracts(cards=[{}, {}], card_movements=nearby_rows + unaffected_rows)
    assert rules.withdrawal_velocity_blocks(spark, source, target, limit=3).isEmpty()

    captured_dfs = []
    original_burst_days = movements.burst_days
    monkeypatch.setattr(
        movements,
        "burst_days",
        lambda df, limit: captured_dfs.append(df) or original_burst_days(df, limit),
    )
    late_source = write_extracts(
        tmp_path / "late", card_movements=[make_withdrawal(7, 0)]
    )
    blocked_df = rules.withdrawal_velocity_blocks(spark, late_source, target, limit=3)
    assert values(blocked_df, "card_id", "blocked_at") == [
        (1, NOON + timedelta(hours=24))
    ]
    assert [sorted(values(df, "movement_id")) for df in captured_dfs] == [[1, 2, 3, 7]]
    assert read_table_values(spark, target, "cards", "status") == ["blocked", None]


def test_changing_limit_reprocesses_full_history(spark, extracts, target):
    source = extracts(
        cards=[{}], card_movements=[make_withdrawal(1, 0), make_withdrawal(2, 1)]
    )
    assert rules.withdrawal_velocity_blocks(spark, source, target).isEmpty()
    assert values(
        rules.withdrawal_velocity_blocks(spark, source, target, limit=2), "peak_count"
    ) == [2]
