"""Tests comparing the distributed operators with sequential reference implementations."""

import itertools
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from bankspark.model.schemas import MONEY
from bankspark.operators import claims as claims_module
from bankspark.operators import components, ordered
from bankspark.operators.changes import (
    merge_into,
    build_table_rows,
    assign_sequential_ids,
)
from bankspark.operators.claims import resolve_claims_in_order
from bankspark.operators.components import connected_components
from bankspark.operators.joins import join_aggregate, tiled_join
from bankspark.operators.ordered import BLOCK_COL, BLOCK_ROWS_SETTING, OrderedGroups
from bankspark.operators.posting import post_movements
from bankspark.session import session_settings
from tests.support import make_df, find_connected_components, get_physical_plan, values

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("key", ["key", None])
def test_ordered_groups_match_sequential_reference(spark, tiny_blocks, key):
    rng = random.Random(0)
    keys = ["hot", "hot", None, "warm", *"abc"]
    rows = [
        (
            row_id,
            rng.choice([*keys, str(row_id)]),
            rng.randrange(3),
            rng.randint(-9, 9),
            rng.choice("xy"),
        )
        for row_id in rng.sample(range(-(10**18), 10**18), 500)
    ]
    groups = OrderedGroups.of(
        make_df(spark, "id long, key string, tie int, n int, tag string", rows),
        key,
        "tie",
        "id",
    )
    result_df = (
        groups.with_row_number("place")
        .with_previous("previous", "tag")
        .with_running_total("total", "n")
        .rows
    )

    rows_by_group, expected = defaultdict(list), []
    for row_id, group, _, n, tag in sorted(rows, key=lambda row: (row[2], row[0])):
        preceding = rows_by_group[key and group]
        expected.append(
            (
                row_id,
                len(preceding) + 1,
                n + sum(n for n, _ in preceding),
                preceding[-1][1] if preceding else None,
            )
        )
        preceding.append((n, {"tag": tag}))
    assert groups.last_block > 0
    assert values(result_df.drop("key"), "id", "place", "total", "previous") == sorted(
        expected
    )
    assert "NestedLoop" not in get_physical_plan(result_df)


def test_sparse_values_are_forward_filled_across_all_null_blocks(spark, tiny_blocks):
    df = spark.range(400).selectExpr("id", "if(id % 150 = 5, id, NULL) AS rare")
    result_df = (
        OrderedGroups.of(df, None, "id")
        .with_latest_before(last_rare="rare", last_id="id")
        .rows
    )
    expected = [
        (max(range(5, n, 150), default=None), n - 1 if n else None) for n in range(400)
    ]
    assert values(result_df, "last_rare", "last_id") == expected


def test_only_skewed_group_is_split_into_balanced_blocks(spark):
    df = spark.range(90_000).withColumn(
        "key", when(col("id") < 30_000, -1).otherwise(floor(col("id") / 10))
    )
    with session_settings(spark, {BLOCK_ROWS_SETTING: "1000"}):
        groups = OrderedGroups.of(df, "key", "id")
    block_sizes = dict(
        groups.blocked.where("key = -1").groupBy(BLOCK_COL).count().collect()
    )
    assert groups.blocked.where(f"key <> -1 AND {BLOCK_COL} > 0").isEmpty()
    assert sorted(block_sizes) == list(range(groups.last_block + 1))
    assert max(block_sizes.values()) < 2000


def test_block_and_partition_sizes_stay_bounded_with_many_split_points(
    spark, monkeypatch
):
    monkeypatch.setattr(ordered, "INDEX_BLOCK_ROWS", 5_000)
    monkeypatch.setattr(ordered, "BLOCKS_PER_TASK", 1_000)
    groups = OrderedGroups.of(spark.range(320_000), None, "id", block_rows=16)
    assert groups.last_block > 19_000
    assert (
        groups.blocked.groupBy(BLOCK_COL).count().agg(F.max("count")).first()[0] < 100
    )
    numbered = (
        groups.with_row_number("place")
        .rows.withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert (
        numbered["place"].to_numpy() == numbered["id"].to_numpy() + 1
    ).all() and len(numbered) == 320_000
    assert max(Counter(numbered["task"].to_numpy().tolist()).values()) < 20_000
    lagged_df = groups.with_previous("previous", "id").rows
    assert lagged_df.where("NOT previous.id <=> nullif(id - 1, -1)").isEmpty()


def test_ordered_groups_do_not_force_broadcast(spark, tiny_blocks):
    with session_settings(spark, NO_BROADCAST_CONF):
        numbered_df = (
            OrderedGroups.of(spark.range(300), None, "id").with_row_number("place").rows
        )
        assert values(numbered_df, "place") == list(range(1, 301))
        assert "Broadcast" not in get_physical_plan(numbered_df)


def test_skewed_group_is_repartitioned_after_shuffle_join(spark, tiny_blocks):
    with session_settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        df = (
            spark.range(2000)
            .withColumn("key", floor(col("id") / 1900))
            .join(spark.range(2).toDF("key"), "key")
        )
        assert (
            largest_task_share(
                OrderedGroups.of(df, "key", "id").with_row_number("place").rows
            )
            < 0.3
        )


def test_join_aggregate_allows_aqe_skew_join_optimization(spark):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    df = spark.range(0, 90_000, 1, 16).withColumn(
        "key", greatest(pmod(F.hash("id"), lit(3000)), lit(2000))
    )
    with session_settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF | skew_join_conf):
        assert largest_task_share(df.join(df.groupBy("key").count(), "key")) > 0.6
        assert (
            largest_task_share(join_aggregate(df, df.groupBy("key").count(), "key"))
            < 0.2
        )


def test_tiled_join_matches_inner_join_and_distributes_skewed_key(spark):
    left = [(0, n) for n in range(200)] + [(1, 0), (1, 0), (2, 0)]
    right = [(0, n) for n in range(100)] + [(1, 5), (3, 5)]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        joined_df = tiled_join(
            make_df(spark, "key int, a int", left),
            make_df(spark, "key int, b int", right),
            "key",
            10,
        )
        expected = [
            (key, a, b)
            for (key, a), (right_key, b) in itertools.product(left, right)
            if key == right_key
        ]
        assert sorted(map(tuple, joined_df.collect())) == sorted(expected)
        assert largest_task_share(joined_df) < 0.3


def post_movements_sequentially(movements: list[tuple], balances: dict) -> list[tuple]:
    balances, outcomes = dict(balances), []
    for _, card_id, kind, amount in sorted(movements):
        delta = {
            "purchase": -amount,
            "withdrawal": -amount,
            "refund": amount,
            "repayment": amount,
        }.get(kind)
        if card_id not in balances:
            outcome = "unknown_card"
        elif delta is None:
            outcome = "ignored"
        elif kind in ("purchase", "withdrawal") and balances[card_id] < amount:
            outcome = "refused"
        else:
            outcome, balances[card_id] = "posted", balances[card_id] + delta
        outcomes.append((outcome, balances.get(card_id)))
    return outcomes


def post_movements_with_spark(
    spark, movements: list[tuple], balances: dict, **options
) -> list[tuple]:
    postings_df = post_movements(
        make_df(
            spark,
            f"movement_id long, card_id long, kind string, amount {MONEY}",
            movements,
        ),
        make_df(spark, f"card_id long, balance {MONEY}", list(balances.items())),
        **options,
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(postings_df))
    return values(postings_df, "outcome", "balance_after")


def test_smaller_debit_is_posted_after_refused_debit(spark):
    movements = [
        (n, 1, "purchase", Decimal(amount)) for n, amount in enumerate([80, 50, 20])
    ]
    assert post_movements_with_spark(spark, movements, {1: Decimal(100)}) == [
        ("posted", 20),
        ("refused", 20),
        ("posted", 0),
    ]


@pytest.mark.parametrize(("block_rows", "leg_rows"), [(40, 400), (1500, 10**6)])
def test_block_posting_matches_sequential_reference(spark, block_rows, leg_rows):
    rng = random.Random(block_rows)
    underfunded_id = 1
    overdrawn_id = 2
    funded_id = 3
    unknown_id = 4
    card_ids = [*6 * [underfunded_id], overdrawn_id, funded_id, unknown_id]
    kinds = ["purchase", "purchase", "withdrawal", "refund", "repayment", "adjustment"]
    amounts = [Decimal(cents) / 100 for cents in range(-300, 2000)]
    movements = [
        (
            movement_id,
            rng.choice([*card_ids, rng.randrange(10, 200)]),
            rng.choice(kinds),
            rng.choice(amounts),
        )
        for movement_id in rng.sample(range(10**17), 4 * block_rows + 2000)
    ]
    balances = {card_id: Decimal(10) for card_id in range(10, 150)}
    balances |= {
        underfunded_id: Decimal(0),
        overdrawn_id: Decimal(-500),
        funded_id: Decimal("9000000000000000.01"),
    }
    settings = {
        BLOCK_ROWS_SETTING: str(block_rows),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        assert post_movements_with_spark(
            spark, movements, balances, leg_rows=leg_rows
        ) == post_movements_sequentially(movements, balances)


GRAPHS = {
    "chain": [(n, n + 1) for n in range(1500)],
    "stars": [(n % 3, n) for n in range(3, 900)] + [(7, 7)],
    "sparse": [
        tuple(random.Random(n).choices(range(-(2**62), 2**62, 2**53), k=2))
        for n in range(600)
    ],
}


@pytest.mark.parametrize("graph", GRAPHS)
@pytest.mark.parametrize("edges_per_task", [20, components.EDGES_PER_TASK])
def test_connected_components_across_partitions(
    spark, monkeypatch, graph, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    with session_settings(spark, NO_COALESCE_CONF):
        vertex_labels = connected_components(
            make_df(spark, "a long, b long", GRAPHS[graph])
        ).collect()
    members = defaultdict(set)
    for vertex, component in vertex_labels:
        members[component].add(vertex)
    assert len(vertex_labels) == sum(map(len, members.values()))
    assert set(map(frozenset, members.values())) == set(
        find_connected_components(GRAPHS[graph]).values()
    )
    assert all(component in vertices for component, vertices in members.items())


@pytest.mark.parametrize("queue_rows", [25, 1000])
def test_claim_resolution_matches_sequential_reference(spark, queue_rows):
    rng = random.Random(0)
    chain = [(n, f"chain{n // 2}", f"chain{(n + 1) // 2}") for n in range(60)]
    claims = chain + [
        (n, str(rng.choice([0, rng.randrange(60)])), str(rng.randrange(60)))
        for n in range(60, 260)
    ]
    expected = []
    for claim in claims:
        if all(
            claim[1] != prior_claim[1] and claim[2] != prior_claim[2]
            for prior_claim in expected
        ):
            expected.append(claim)
    granted_df = resolve_claims_in_order(
        make_df(spark, "id long, a string, b string", claims),
        "id",
        ["a", "b"],
        queue_rows,
    )
    assert values(granted_df, "id", "a", "b") == expected


def test_independent_claim_chains_are_resolved_in_parallel(spark, monkeypatch):
    results = []
    resolve_chains = claims_module._serve_chains
    monkeypatch.setattr(
        claims_module,
        "_serve_chains",
        lambda *args: results.append(resolve_chains(*args)) or results[-1],
    )
    chains = [
        (100 * n + chain, f"{chain}-{n // 2}", f"{chain}-{(n + 1) // 2}")
        for chain in range(50)
        for n in range(8)
    ]
    granted_df = resolve_claims_in_order(
        make_df(spark, "id long, a string, b string", chains),
        "id",
        ["a", "b"],
        queue_rows=8,
    )
    assert values(granted_df, "id") == [
        100 * n + chain for n in (0, 2, 4, 6) for chain in range(50)
    ]
    with session_settings(spark, NO_COALESCE_CONF):
        assert len(results) == 1 and largest_task_share(results[0]) < 0.5


def test_merge_applies_null_updates_and_preserves_unmatched_rows(spark):
    target_df = make_df(spark, "id int, status string", [(1, "a"), (2, "b"), (3, "c")])
    updates_df = make_df(spark, "id int, new string", [(1, None), (2, "x"), (9, "y")])
    assert values(merge_into(target_df, updates_df, "id", status="new"), "status") == [
        None,
        "x",
        "c",
    ]


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    df = build_table_rows(
        "accounts",
        make_df(spark, "account_id long, status string", [(7, None)]),
        "account_id",
        "status",
    )
    assert values(df, "account_number", "balance", "status", "closed_at") == [
        ("7", 0, None, None)
    ]


def test_sequential_ids_continue_from_max_existing_id(spark, tiny_blocks):
    requests_df = spark.range(0, 1000, 10).toDF("request_id")
    assert values(
        assign_sequential_ids(requests_df, "request_id", spark.range(50)), "id"
    ) == list(range(50, 150))
    assert values(
        assign_sequential_ids(requests_df, "request_id", spark.range(0)), "id"
    ) == list(range(1, 101))
