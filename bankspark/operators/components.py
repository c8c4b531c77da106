"""Connected components by iterative graph contraction.

Each pass distributes the edges across partitions of bounded size and runs union-find within each
partition. A vertex assigned different roots in different partitions creates edges between those
roots, and these edges form the next, much smaller graph. Roots are chosen in pseudorandom order,
so even a long path shrinks by a constant fraction per pass.
"""

import math
import random
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    struct,
    when,
)

from bankspark.functions.columns import alias_columns
from bankspark.operators.joins import join_aggregate
from bankspark.sources.scratch import materialize

# Pickle the task function by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target partition size when the edge count is known. Fewer, larger partitions contract more per pass.
EDGES_PER_TASK = 500_000


def summarize_components(
    vertices_df: DataFrame, key: str, edges_df: DataFrame, **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per connected component and return them for each of its vertices.

    ``edges_df`` has two columns of bigint keys. An isolated vertex forms its own component.
    """
    labeled_df = vertices_df.join(
        connected_components(edges_df).toDF(key, "component"), key, "left"
    )
    labeled_df = labeled_df.withColumn("component", coalesce("component", key))
    summaries_df = labeled_df.groupBy("component").agg(*alias_columns(**aggregates))
    return join_aggregate(labeled_df, summaries_df, "component").select(
        key, *aggregates
    )


def connected_components(
    edges_df: DataFrame, edge_count: int | None = None
) -> DataFrame:
    """Return ``vertex, component`` for each edge endpoint, where ``component`` is the id of a member vertex.

    Passing ``edge_count``, if known, can save a pass.
    """
    edges_df = edges_df.toDF("source", "target")
    rng = random.Random(0)
    roots_by_pass = []
    while not roots_by_pass or edge_count:
        roots_df = materialize(
            _contract_edges(edges_df, edge_count, rng.getrandbits(63) | 1)
        )
        roots_by_pass.append(roots_df.select("vertex", "root"))
        root_edges_df = roots_df.select(
            col("root").alias("source"), explode("other_roots").alias("target")
        )
        edges_df = root_edges_df.distinct()
        edge_count = root_edges_df.count()

    components_df = roots_by_pass.pop()
    for roots_df in reversed(roots_by_pass):
        joined_df = roots_df.join(
            components_df.toDF("root", "later_root"), "root", "left"
        )
        components_df = joined_df.select("vertex", coalesce("later_root", "root"))
    return components_df.toDF("vertex", "component")


def _contract_edges(
    edges_df: DataFrame, edge_count: int | None, multiplier: int
) -> DataFrame:
    """Return each vertex with its ``root`` and its ``other_roots``, at most one per partition."""
    reversed_edge = struct(*alias_columns(source="target", target="source"))
    bidirectional_df = edges_df.select(
        inline(array(struct("source", "target"), reversed_edge))
    )
    # Rebalancing colocates a vertex's edges unless there are too many for one partition.
    partitioned_df = bidirectional_df.hint("rebalance", "source")
    if edge_count is not None:
        partitioned_df = partitioned_df.coalesce(
            max(1, math.ceil(edge_count / EDGES_PER_TASK))
        )
    local_roots_df = partitioned_df.mapInArrow(
        partial(_union_find_partition, multiplier=multiplier),
        "vertex bigint, root bigint, is_source boolean",
    )
    roots_df = local_roots_df.groupBy("vertex").agg(
        F.min(when(col("is_source"), col("root"))).alias("root"),
        collect_set("root").alias("roots"),
    )
    return roots_df.select(
        "vertex", "root", array_remove("roots", col("root")).alias("other_roots")
    )


def _union_find_partition(
    batches: Iterator[pa.RecordBatch], multiplier: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find over one partition's edges. An odd multiplier permutes the 64-bit ids."""
    batches = list(batches)
    if not batches:
        return
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    _, first_indices, inverse_indices = np.unique(
        endpoints * multiplier, return_index=True, return_inverse=True
    )
    vertices, (left, right) = endpoints[first_indices], np.split(inverse_indices, 2)
    is_source = np.bincount(left, minlength=len(vertices)) > 0

    roots = merge_roots(np.arange(len(vertices)), left, right)
    yield pa.record_batch(
        {"vertex": vertices, "root": vertices[roots], "is_source": is_source}
    )


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets joined by each edge and return each element's root, the smallest member of its set."""
    parent = roots.copy()
    left = roots[left]
    right = roots[right]
    while (roots_differ := left != right).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent
