"""Tests for which movement blocks are aggregated to propagate balances between blocks."""

from bankspark.operators import posting
from bankspark.sources.scratch import materialize
from tests.support import make_df, values


def test_first_blocks_skip_aggregation_and_are_posted_correctly(
    spark, tiny_blocks, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(posting, "materialize", materialize_spy)
    rows = [
        (n, 1 if n < 80 else 2, "purchase", 500 if n in (0, 50) else 1)
        for n in range(82)
    ]
    movements_df = make_df(
        spark, "movement_id long, card_id long, kind string, amount long", rows
    )
    postings_df = posting.post_movements(
        movements_df, make_df(spark, "card_id long, balance long", [(1, 100), (2, 1)])
    )

    assert values(postings_df, "balance_after") == [
        *range(100, 50, -1),
        *range(51, 21, -1),
        0,
        0,
    ]
    block_flags = {
        (block["card_id"], block["_block"] > 0, block["net"] is not None)
        for block in materialized_dfs[0].collect()
    }
    assert block_flags == {(1, False, False), (1, True, True), (2, False, False)}
