"""Tests for the balance stream's scan counts and its handling of edge-case movements."""

from decimal import Decimal

from bankspark.sources.bank import Bank
from bankspark.sources.scratch import materialize
from bankspark.streaming import balances
from bankspark.streaming.history import ID_RANGE_BITS, RANGES_PER_BATCH
from tests.support import table_to_multiset, get_scanned_files, values, write_extracts


def post(spark, base_dir, batch_id: int, movements: list[dict]) -> str:
    """Post a batch to the ledger under base_dir and return the batch file path. Cards 1 and 2 start at 100."""
    source = write_extracts(
        base_dir / str(batch_id), cards=[{"balance": 100}] * 2, card_movements=movements
    )
    batch_df = Bank.of_extracts(spark, source).table("card_movements")[
        ["movement_id", "card_id", "kind", "amount"]
    ]
    ledger = balances.CardLedger(spark, str(base_dir / "ledger"))
    with ledger.catalog:
        ledger.post([f"{source}/cards.parquet"], batch_df, batch_id)
    return f"{source}/card_movements.parquet"


def test_batch_and_postings_are_each_scanned_three_times(
    spark, tmp_path, monkeypatch, files_scanned
):
    materialized = []
    monkeypatch.setattr(
        balances,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    batch_path = post(spark, tmp_path, 0, [{}, {"amount": 500}])
    (postings_path,) = [
        get_scanned_files(df)[0] for df in materialized if "outcome" in df.columns
    ]
    # One scan each to find the batch's cards, get the maximum row count per card, and post the movements.
    assert files_scanned.count(batch_path) == 3
    # One scan each for the history, the refused movements and the balances.
    assert files_scanned.count(postings_path) == 3


def test_history_preserves_edge_case_movements(spark, tmp_path):
    large_id = 2**50
    max_amount = Decimal("9999999999999999.99")
    rows = [
        (2, 1, "purchase", Decimal("-0.01"), "posted"),
        (3, 1, "withdrawal", max_amount, "refused"),
        (large_id, 1, "repayment", 0, "posted"),
        (4, 2, "refund", None, "posted"),
        (5, None, "purchase", 7, "unknown_card"),
        (6, 77, "refund", -max_amount, "unknown_card"),
    ]
    columns = ["movement_id", "card_id", "kind", "amount"]
    post(
        spark,
        tmp_path,
        0,
        [
            *(dict(zip(columns, row)) for row in rows),
            {"movement_id": None, "amount": 0},
        ],
    )
    post(spark, tmp_path, 1, [{"movement_id": 1, "kind": "refund", "amount": 5}])
    post(spark, tmp_path, 2, [])

    history = spark.read.parquet(str(tmp_path / "ledger/postings"))
    assert table_to_multiset(
        history.filter("batch = 0").select(*columns, "outcome").toArrow()
    ) == dict.fromkeys(rows, 1)
    range_size = 2 ** max(
        ID_RANGE_BITS, (large_id // RANGES_PER_BATCH - 1).bit_length()
    )
    assert sorted(values(history.filter("batch = 1"), "ids_up_to")) == [
        range_size - 1
    ] * 3 + [large_id + range_size - 1]
    closing_balances = values(
        balances.CardLedger(spark, str(tmp_path / "ledger")).balances(),
        "closing_balance",
    )
    assert closing_balances == [Decimal("105.01"), 100]
