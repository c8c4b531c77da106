"""Resolve unique-key conflicts between requests in a batch, giving priority to the earliest."""

import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bankspark.operators.components import connected_components
from bankspark.operators.joins import join_aggregate, union_all
from bankspark.operators.ordered import OrderedGroups
from bankspark.sources.scratch import materialize

# Pickle the task function by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SEQUENTIAL_ROWS = 500_000


def get_earliest_claims(
    claims: DataFrame, existing_keys_df: DataFrame, order: str
) -> DataFrame:
    """Return the ``order`` of the earliest claim on each unused key. ``existing_keys_df``'s columns form the key."""
    earliest_df = claims.groupBy(existing_keys_df.columns).agg(
        F.min(order).alias(order)
    )
    return earliest_df.join(
        existing_keys_df.distinct(), existing_keys_df.columns, "anti"
    ).select(order)


def resolve_claims_in_order(
    claims: DataFrame,
    order: str,
    keys: list[str],
    queue_rows: int = MAX_SEQUENTIAL_ROWS,
) -> DataFrame:
    """Return the claims that are accepted, in order, when each requires all of its keys to be unused.

    A rejected claim reserves no keys, so one rejection can unblock a later claim, which blocks
    a third, and so on. A parallel first pass accepts every claim that is the earliest on all of its
    keys and drops those they block, leaving only such conflict chains. Chains that share no key are
    then resolved in parallel, each sequentially and ``queue_rows`` claims at a time, until none remain.
    """
    claims = claims.select(order, *keys)
    accepted_dfs = [materialize(get_earliest_on_all_keys(claims, order, keys))]
    claims = materialize(_filter_unblocked_claims(claims, accepted_dfs[-1], keys))
    while not claims.isEmpty():
        if "chain" not in claims.columns:
            claims = materialize(_with_conflict_groups(claims, order, keys))
        accepted_dfs.append(materialize(_serve_chains(claims, order, keys, queue_rows)))
        claims = materialize(_filter_unblocked_claims(claims, accepted_dfs[-1], keys))
    return union_all(accepted_dfs)


def get_earliest_on_all_keys(
    claims: DataFrame, order: str, keys: list[str]
) -> DataFrame:
    """Return the claims that share no key with an earlier claim."""
    earliest_df = claims
    for key in keys:
        earliest_df = earliest_df.join(
            claims.groupBy(key).agg(F.min(order).alias(order)), order, "semi"
        )
    return earliest_df


def _filter_unblocked_claims(
    claims: DataFrame, accepted_df: DataFrame, keys: list[str]
) -> DataFrame:
    for key in keys:
        claims = claims.join(accepted_df, key, "anti")
    return claims


def _with_conflict_groups(claims: DataFrame, order: str, keys: list[str]) -> DataFrame:
    """Add a ``chain`` id that identifies each group of claims connected through shared keys."""
    edges_df = union_all(
        join_aggregate(
            claims, claims.groupBy(key).agg(F.min(order).alias("first")), key
        ).select(order, "first")
        for key in keys
    )
    return claims.join(connected_components(edges_df).toDF(order, "chain"), order)


def _serve_chains(
    claims: DataFrame, order: str, keys: list[str], queue_rows: int
) -> DataFrame:
    groups = OrderedGroups.of(claims, "chain", order).with_row_number("place")
    candidates_df = groups.rows.filter(col("place") <= queue_rows).drop("place")
    sorted_df = candidates_df.repartition(
        groups.partitions, "chain"
    ).sortWithinPartitions("chain", order)
    return sorted_df.mapInArrow(
        partial(_resolve_partition_claims, keys=keys), candidates_df.schema
    ).drop("chain")


def _resolve_partition_claims(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    current_chain, reserved_keys = None, set()
    for batch in batches:
        accepted_mask = []
        for chain, claim in zip(
            batch["chain"].to_pylist(), batch.select(keys).to_pylist()
        ):
            if chain != current_chain:
                current_chain, reserved_keys = chain, set()
            accepted_mask.append(reserved_keys.isdisjoint(claim.items()))
            if accepted_mask[-1]:
                reserved_keys.update(claim.items())
        yield batch.filter(pa.array(accepted_mask, pa.bool_()))
