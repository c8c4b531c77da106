"""An array-backed frequent-pattern tree (FP-tree): consistently ordered item paths, with shared prefixes stored once."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ROOT = -1


@dataclass(frozen=True)
class PatternTree:
    """An FP-tree where node ``n`` has item ``items[n]``, parent ``parents[n]`` and support count ``weights[n]``."""

    items: np.ndarray
    parents: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, items: np.ndarray, offsets: np.ndarray, path_counts: np.ndarray
    ) -> "PatternTree":
        """Build a tree by inserting each path ``items[offsets[p]:offsets[p + 1]]`` with count ``path_counts[p]``.

        Items must be small non-negative integers. The tree is built level by level, vectorised across all paths.
        """
        num_items = items.max(initial=0) + 1
        lengths = np.diff(offsets)
        path_ids = np.arange(len(lengths))
        node_ids = np.full(len(lengths), ROOT)
        levels = [np.zeros((3, 0), np.int64)]
        num_nodes = 0
        for depth in range(lengths.max(initial=0)):
            is_active = lengths[path_ids] > depth
            path_ids = path_ids[is_active]
            node_ids = node_ids[is_active]
            child_keys, child_idx = np.unique(
                node_ids * num_items + items[offsets[path_ids] + depth],
                return_inverse=True,
            )
            weights = np.zeros(len(child_keys), np.int64)
            np.add.at(weights, child_idx, path_counts[path_ids])
            levels.append(
                np.stack([child_keys % num_items, child_keys // num_items, weights])
            )
            node_ids = num_nodes + child_idx
            num_nodes = num_nodes + len(child_keys)
        return cls(*np.concatenate(levels, axis=1))

    def ancestries(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every (node, ancestor) pair once, as parallel arrays: all parents, then all grandparents, and so on."""
        nodes = np.arange(len(self.parents))
        ancestors = self.parents
        while (has_ancestor := ancestors != ROOT).any():
            nodes = nodes[has_ancestor]
            ancestors = ancestors[has_ancestor]
            yield nodes, ancestors
            ancestors = self.parents[ancestors]
