"""Hamming-distance self-join of 64-bit fingerprints using binary tries.

The join traverses pairs of trie nodes and prunes a pair as soon as the Hamming distance between
their prefixes exceeds the maximum. Near the root that would prune nothing, so the bits are split into
more blocks than the maximum distance, and one trie is built for each combination of blocks that could
match exactly, with those blocks as its prefix. Two near-duplicate fingerprints share the prefix of at
least one trie. Spark shuffles by that prefix (``top``), and a task self-joins each subtrie.

A large cluster of near-duplicates produces an oversized subtrie. It is split into runs of adjacent leaves,
and each pair of runs whose constant bits are within the maximum distance becomes a task's initial node
pair. Tasks emit only a spanning forest of their matches, never all pairs.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    col,
    expr,
    inline,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from bankspark.llm.arrays import run_start_mask
from bankspark.llm.frames import group_by_bucket, stored
from bankspark.operators.components import merge_roots
from bankspark.operators.ordered import BLOCK_COL, OrderedGroups
from bankspark.session import get_shuffle_partitions

# More blocks make more tries with smaller subtries. They are added until a subtrie has about this many leaves.
SUBTRIE_LEAVES = 512

LEAVES_PER_RUN = 10_000
LEAVES_PER_BUCKET = 100_000

# Node pairs processed per step of the depth-first traversal, which bounds a task's memory use.
STEP_PAIRS = 1 << 16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, leaves_per_run: int = LEAVES_PER_RUN
) -> DataFrame:
    """Return ``a, b`` edges spanning the connected components of distinct fingerprints within ``max_distance``."""
    if not 0 <= max_distance < 16:
        raise ValueError("fingerprints can be linked at 0 to 15 differing bits")
    count = fingerprints.count()
    layouts = _build_trie_layouts(max_distance, count)
    positions = [
        _trie_position(trie_id, layout, len(layout) - max_distance)
        for trie_id, layout in enumerate(layouts)
    ]
    leaves = fingerprints.select("fingerprint", inline(array(*positions)))
    runs = OrderedGroups.of(leaves, "top", "path", block_rows=leaves_per_run)
    leaves = runs.blocked.select(
        "fingerprint", "top", "path", col(BLOCK_COL).alias("run")
    )
    tiles = leaves.withColumns({"first_run": col("run"), "second_run": col("run")})
    if runs.last_block:
        tiles = tiles.unionByName(
            leaves.join(
                stored(_find_candidate_run_pairs(leaves, max_distance)), ["top", "run"]
            )
        )

    num_buckets = max(
        get_shuffle_partitions(fingerprints.sparkSession),
        math.ceil(count * len(layouts) / LEAVES_PER_BUCKET),
    )
    tiles = tiles.withColumn(
        "lot", pmod(F.hash("top", "first_run", "second_run"), lit(num_buckets))
    )
    grouped_tiles = group_by_bucket(tiles, num_buckets, "first_run", "second_run")
    return grouped_tiles.applyInArrow(
        lambda leaves: _join_subtries(leaves, max_distance), "a bigint, b bigint"
    )


def _build_trie_layouts(max_distance: int, count: int) -> list[list[range]]:
    """Return each trie's blocks of bit positions, ordered from the root down."""
    num_blocks = max(2, max_distance + 1)
    while count / 2 ** (64 * (num_blocks - max_distance) / num_blocks) > SUBTRIE_LEAVES:
        num_blocks += 1
    blocks = [
        range(64 * i // num_blocks, 64 * (i + 1) // num_blocks)
        for i in range(num_blocks)
    ]
    return [
        [*prefix, *(block for block in blocks if block not in prefix)]
        for prefix in combinations(blocks, num_blocks - max_distance)
    ]


def _trie_position(trie_id: int, layout: list[range], num_prefix_blocks: int) -> Column:
    """Return a fingerprint's ``path`` in one trie and its subtrie key ``top`` (prefix blocks, then the trie id)."""
    path = lit(0).cast("bigint")
    for block in layout:
        bits = shiftrightunsigned("fingerprint", block.start).bitwiseAND(
            2 ** len(block) - 1
        )
        path = shiftleft(path, len(block)).bitwiseOR(bits)
    subtrie_key = (
        path.bitwiseAND(-(2 ** sum(map(len, layout[num_prefix_blocks:])))) + trie_id
    )
    return struct(subtrie_key.alias("top"), path.alias("path"))


def _find_candidate_run_pairs(leaves: DataFrame, max_distance: int) -> DataFrame:
    """Return ``top, first_run, second_run, run`` for both runs of each pair that may be within ``max_distance``."""
    runs = leaves.groupBy("top", "run").agg(
        bit_and("path").alias("ones"), expr("~bit_or(path) AS zeros")
    )
    pairs = runs.alias("a").join(runs.filter("run > 0").alias("b"), "top")
    pairs = pairs.filter(
        f"a.run < b.run AND bit_count(a.ones & b.zeros | a.zeros & b.ones) <= {max_distance}"
    )
    return pairs.selectExpr(
        "top",
        "a.run AS first_run",
        "b.run AS second_run",
        "explode(array(a.run, b.run)) AS run",
    )


@dataclass(frozen=True)
class _Tries:
    """Path-compressed binary tries. Leaves are stored first, then one internal node per pair of adjacent leaves.

    A node covers the leaves from ``first`` to ``last``, whose paths differ only in the lowest ``height`` bits.
    """

    height: np.ndarray
    first: np.ndarray
    last: np.ndarray
    children: np.ndarray
    roots: np.ndarray

    @classmethod
    def of(cls, paths: np.ndarray, is_trie_start: np.ndarray) -> "_Tries":
        """Build bottom-up from paths that are distinct and sorted within each trie."""
        num_leaves = len(paths)
        diff_bits = paths[1:] ^ paths[:-1]
        for shift in (1, 2, 4, 8, 16, 32):
            diff_bits |= diff_bits >> np.uint64(shift)
        split_heights = np.where(is_trie_start[1:], 0, np.bitwise_count(diff_bits))
        first, last = np.tile(np.arange(num_leaves), (2, 2))[:, :-1]
        children = np.zeros((2, len(first)), np.int64)
        node_by_start, node_by_end = np.tile(np.arange(num_leaves), (2, 1))
        for height in np.unique(split_heights[split_heights > 0]):
            splits = np.flatnonzero(split_heights == height)
            nodes = num_leaves + splits
            left = node_by_end[splits]
            right = node_by_start[splits + 1]
            children[:, nodes], first[nodes], last[nodes] = (
                (left, right),
                first[left],
                last[right],
            )
            node_by_start[first[nodes]] = node_by_end[last[nodes]] = nodes
        return cls(
            np.append(np.zeros(num_leaves, np.uint8), split_heights),
            first,
            last,
            children,
            node_by_start[is_trie_start],
        )

    def sets(self, leaf_roots: np.ndarray) -> np.ndarray:
        """Return each node's component id if all its leaves share one, otherwise a unique negative id."""
        segment_ids = np.cumsum(run_start_mask(leaf_roots))
        is_single_component = segment_ids[self.first] == segment_ids[self.last]
        return np.where(
            is_single_component, leaf_roots[self.first], -1 - np.arange(len(self.first))
        )


def _join_subtries(leaves: pa.Table, max_distance: int) -> pa.Table:
    leaves = leaves.sort_by([("top", "ascending"), ("path", "ascending")])
    subtrie_key, run, path, fingerprint = (
        leaves[name].to_numpy() for name in ("top", "run", "path", "fingerprint")
    )
    tries = _Tries.of(path.view(np.uint64), run_start_mask(subtrie_key, run))
    if leaves["first_run"][0] == leaves["second_run"][0]:
        # Self-joining a subtrie is equivalent to joining the two children of each of its internal nodes.
        pairs = tries.children[:, tries.height > 0]
    else:
        pairs = tries.roots.reshape(-1, 2).T
    roots = _traverse(tries, path.view(np.uint64), *pairs, max_distance)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table({"a": fingerprint[non_roots], "b": fingerprint[roots[non_roots]]})


def _traverse(
    tries: _Tries,
    paths: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Descend from the node pairs, union leaves within ``max_distance``, and return each leaf's union-find root."""
    paths, roots = paths[tries.first], np.arange(len(paths))
    components = tries.sets(roots)
    stack = [(left, right)]
    while stack:
        left, right = stack.pop()
        if len(left) > STEP_PAIRS:
            stack.append((left[STEP_PAIRS:], right[STEP_PAIRS:]))
            left = left[:STEP_PAIRS]
            right = right[:STEP_PAIRS]
        remaining_bits = np.maximum(tries.height[left], tries.height[right])
        prefix_distances = np.bitwise_count(
            (paths[left] ^ paths[right]) >> remaining_bits
        )
        is_candidate = (prefix_distances <= max_distance) & (
            components[left] != components[right]
        )
        if (is_match := is_candidate & (remaining_bits == 0)).any():
            roots = merge_roots(roots, left[is_match], right[is_match])
            components = tries.sets(roots)
        if (should_descend := is_candidate & (remaining_bits > 0)).any():
            left = left[should_descend]
            right = right[should_descend]
            higher_nodes = np.where(
                tries.height[left] >= tries.height[right], left, right
            )
            stack.append(
                (
                    tries.children[:, higher_nodes].ravel(),
                    np.tile(left + right - higher_nodes, 2),
                )
            )
    return roots
