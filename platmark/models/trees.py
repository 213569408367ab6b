"""Executor-side bootstrap weighting and tree traversal for blocks of rows.

A tree is an array of ``NODE_DTYPE`` records in level order. A row goes to a node's ``left`` child
if its value is at most the threshold, and otherwise to the right child at ``left + 1``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

NODE_DTYPE = np.dtype(
    [
        ("place", "i4"),
        ("feature", "i4"),
        ("left", "i4"),
        ("threshold", "f8"),
        ("value", "f8"),
    ]
)
LEAF = -1

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


def hash_to_uniform(hashes: np.ndarray, tree: int) -> np.ndarray:
    """Map each 64-bit hash to a uniform value in [0, 1) that differs per tree (SplitMix64)."""
    bits = hashes.view(np.uint64) + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)) / 2.0**64


def bootstrap_weights(row_hashes: np.ndarray, tree: int) -> np.ndarray:
    """Return each row's bootstrap weight for a tree: a Poisson(1) count derived from its hash.

    Any task can recompute the weights, so samples are never stored and survive executor loss.
    """
    return np.searchsorted(_POISSON_CDF, hash_to_uniform(row_hashes, tree))


def pruned(tree: np.ndarray, depth: int) -> np.ndarray:
    """Return the tree pruned to ``depth``, as if it had been trained with that depth limit."""
    nodes = tree[tree["place"] < 2 ** (depth + 1)]
    at_limit = nodes["place"] >= 2**depth
    (
        nodes["feature"][at_limit],
        nodes["left"][at_limit],
        nodes["threshold"][at_limit],
    ) = (LEAF, 0, 0)
    return nodes


def route(tree: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return each row's leaf index. Leaves point to themselves so all rows advance in lockstep."""
    is_leaf = tree["feature"] == LEAF
    feature = np.where(is_leaf, 0, tree["feature"]).astype(np.intp)
    left = np.where(is_leaf, np.arange(len(tree)), tree["left"])
    threshold = np.where(is_leaf, np.inf, tree["threshold"])
    row_offsets = np.arange(len(features)) * features.shape[1]
    nodes = np.zeros(len(features), int)
    for _ in range(int(tree["place"].max()).bit_length() - 1):
        values = features.take(row_offsets + feature.take(nodes))
        nodes = left.take(nodes) + (values > threshold.take(nodes))
    return nodes


def swap_effects(
    tree: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return predictions, flat (row, feature) indices of path-changing swaps, and their deltas.

    ``pairs[row, feature]`` holds the original value and a donor row's value. A swap matters only
    if the donor value takes the other branch at a node on the row's path, so only those few
    branches are traversed instead of rescoring each row once per feature.
    """
    num_rows, num_features, _ = pairs.shape
    left = tree["left"].copy()
    threshold = tree["threshold"].copy()
    divergences = [np.empty((2, 0), int)]
    has_diverged = np.zeros(num_rows * num_features, bool)

    def record_divergences(
        row_idx: np.ndarray, nodes: np.ndarray, feature_idx: np.ndarray
    ) -> np.ndarray:
        flat_idx = row_idx * num_features + feature_idx
        node_threshold = threshold.take(nodes)
        original = pairs.take(2 * flat_idx)
        donor_goes_right = pairs.take(2 * flat_idx + 1) > node_threshold
        new_idx = np.flatnonzero(
            (donor_goes_right != (original > node_threshold))
            & ~has_diverged.take(flat_idx)
        )
        has_diverged[flat_idx[new_idx]] = True
        divergences.append(
            (flat_idx[new_idx], left[nodes[new_idx]] + donor_goes_right[new_idx])
        )
        return original

    predicted = tree["value"][
        _traverse_to_leaves(tree, np.zeros(num_rows, int), record_divergences)
    ]
    swap_idx, start_nodes = np.concatenate(divergences, axis=1)
    swap_rows = swap_idx // num_features

    def get_swapped_values(
        paths: np.ndarray, _: np.ndarray, feature_idx: np.ndarray
    ) -> np.ndarray:
        flat_idx = swap_rows.take(paths) * num_features + feature_idx
        return pairs.take(2 * flat_idx + (flat_idx == swap_idx.take(paths)))

    leaves = _traverse_to_leaves(tree, start_nodes, get_swapped_values)
    return predicted, swap_idx, tree["value"][leaves] - predicted[swap_rows]


def _traverse_to_leaves(
    tree: np.ndarray, start_nodes: np.ndarray, value: Callable[..., np.ndarray]
) -> np.ndarray:
    """Return each start node's leaf, looking up features with ``value(paths, nodes, features)``."""
    feature = tree["feature"].astype(np.intp)
    left = tree["left"].astype(np.intp)
    threshold = tree["threshold"].copy()
    leaves = start_nodes.copy()
    paths = np.arange(len(start_nodes))
    nodes = start_nodes
    while True:
        feature_idx = feature.take(nodes)
        active = np.flatnonzero(feature_idx != LEAF)
        if len(active) < len(paths):
            leaves[paths] = nodes
            paths = paths.take(active)
            nodes = nodes.take(active)
            feature_idx = feature_idx.take(active)
        if not len(paths):
            return leaves
        nodes = left.take(nodes) + (
            value(paths, nodes, feature_idx) > threshold.take(nodes)
        )
