"""Split finding for tree nodes, using the same rule for histograms and for individual rows.

A node's ``place`` is its heap index: the root is 1, and ``p`` has children ``2 p`` and ``2 p + 1``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from platmark.models.binning import BINS
from platmark.models.trees import LEAF, hash_to_uniform

# Node record used in training. Rows at or below ``bin`` go left; totals use quantized labels.
GROWN_NODE_DTYPE = np.dtype(
    [
        ("place", "i4"),
        ("feature", "i4"),
        ("bin", "i4"),
        ("weight", "f8"),
        ("total", "f8"),
    ]
)

# Approximate number of values per chunk in the split search, sized to fit the CPU cache.
_CACHED_CELLS = 16_384
# Sorting this many values costs about as much as the fixed overhead of one histogram split.
_NODE_CELLS = 8_192
# Small nodes are searched in batches of up to this many values, at eight bytes each.
_SORTED_CELLS = 2**20
_BIN_BITS = (BINS - 1).bit_length()


@dataclass(frozen=True)
class SplitRule:
    """Selects the split that most reduces squared error among ``eligible`` candidate features.

    Each node permutes the features using their seeded ``feature_draws`` and takes the first
    ``eligible`` as candidates. Ties are broken by that order, then by the lower bin.
    """

    feature_draws: np.ndarray
    eligible: int
    max_depth: int

    def may_split(self, places: np.ndarray) -> np.ndarray:
        """Return whether each node's depth is less than ``max_depth``."""
        return places < 2**self.max_depth

    def cut(
        self, tree: int, place: int, weights: np.ndarray, label_sums: np.ndarray
    ) -> np.ndarray:
        """Split a node from its histograms. Return it, with its children if there is any gain."""
        left_weight = weights.cumsum(axis=1)
        left_total = label_sums.cumsum(axis=1)
        weight = left_weight[0, -1]
        total = left_total[0, -1]
        gains = _split_gains(left_weight, left_total, weight, total)
        (feature,) = self._choose(
            tree, np.array([place]), gains.max(axis=1, keepdims=True)
        )
        if feature == LEAF:
            return np.array([(place, LEAF, 0, weight, total)], GROWN_NODE_DTYPE)
        left_bin = gains[feature].argmax()
        right_bin = left_weight[feature].searchsorted(
            left_weight[feature, left_bin], "right"
        )
        left_stats = left_weight[feature, left_bin], left_total[feature, left_bin]
        nodes = [
            (place, feature, _midpoint_bin(left_bin, right_bin), weight, total),
            (2 * place, LEAF, 0, *left_stats),
            (2 * place + 1, LEAF, 0, weight - left_stats[0], total - left_stats[1]),
        ]
        return np.array(nodes, GROWN_NODE_DTYPE)

    def finish(
        self, tree: int, place: int, examples: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Grow a node's full subtree from its rows and return the nodes sorted by ``place``.

        Equivalent to applying ``cut`` recursively. Only the smaller child's histogram is built;
        its sibling's is obtained by subtracting that from the parent's.
        """
        bins = examples["bins"]
        sums = row_sums(examples, weights)
        max_sort_rows = BINS + _NODE_CELLS // bins.shape[1]
        nodes = []
        small_nodes = []
        stack = [(place, np.arange(len(bins)), None)]
        while stack:
            place, rows, hist = stack.pop()
            if len(rows) <= max_sort_rows or not self.may_split(place):
                small_nodes.append((place, rows))
                continue
            hist = bin_totals(bins, sums, rows) if hist is None else hist
            split_nodes = self.cut(tree, place, hist.imag, hist.real)
            if len(split_nodes) == 1 or not self.may_split(2 * place):
                nodes.append(split_nodes)
                continue
            nodes.append(split_nodes[:1])
            goes_right = bins[rows, split_nodes["feature"][0]] > split_nodes["bin"][0]
            side = int(2 * np.count_nonzero(goes_right) < len(rows))
            smaller = rows[goes_right == side]
            larger = rows[goes_right != side]
            smaller_hist = (
                bin_totals(bins, sums, smaller) if len(larger) > max_sort_rows else 0
            )
            stack += [
                (2 * place + 1 - side, larger, hist - smaller_hist),
                (2 * place + side, smaller, smaller_hist),
            ]

        batch_size = max(1, _SORTED_CELLS // (max_sort_rows * bins.shape[1]))
        for start in range(0, len(small_nodes), batch_size):
            places, node_rows = zip(*small_nodes[start : start + batch_size])
            rows = np.concatenate(node_rows)
            row_counts = dict(zip(places, map(len, node_rows)))
            nodes.append(
                self._sort_out(tree, row_counts, examples.take(rows), sums[rows])
            )
        nodes = np.frombuffer(b"".join(nodes), GROWN_NODE_DTYPE)
        return nodes[np.argsort(nodes["place"])]

    def _sort_out(
        self,
        tree: int,
        row_counts: dict[int, int],
        examples: np.ndarray,
        sums: np.ndarray,
    ) -> np.ndarray:
        """Grow the subtrees of small nodes level by level. ``row_counts`` is keyed by ``place``."""
        bins = np.ascontiguousarray(examples["bins"].T)
        labels = examples["label"]
        rows = np.arange(len(labels))
        places = np.array([*row_counts])
        node = np.arange(len(places)).repeat([*row_counts.values()])
        levels = []
        while len(rows):
            levels.append(level := np.zeros(len(places), GROWN_NODE_DTYPE))
            level["place"], level["feature"] = places, LEAF
            level["weight"] = np.bincount(node, sums.imag[rows])
            level["total"] = np.bincount(node, sums.real[rows])
            is_impure = (
                np.bincount(node, labels[rows] != labels[rows[node.searchsorted(node)]])
                > 0
            )
            can_split = is_impure & self.may_split(places)
            rows = rows[can_split[node]]
            node = node[can_split[node]]
            if not len(rows):
                break

            starts = node.searchsorted(np.flatnonzero(can_split))
            gains = _split_gains_by_row(bins, sums, rows, node, level)
            best_gains = np.maximum.reduceat(gains, starts, axis=1)
            level["feature"][can_split] = self._choose(
                tree, places[can_split], best_gains
            )
            split_features = level["feature"][node]
            row_bins = bins[split_features, rows].astype(int)
            sorted_bins = row_bins[np.lexsort((row_bins, node))]
            best_idx = np.lexsort((-gains[split_features, np.arange(len(rows))], node))[
                starts
            ]
            level["bin"][can_split] = _midpoint_bin(
                sorted_bins[best_idx], sorted_bins[best_idx + 1]
            )

            children = 2 * places[node] + (row_bins > level["bin"][node])
            active = np.flatnonzero(split_features != LEAF)
            active = active[np.argsort(children[active], kind="stable")]
            rows, (places, node) = rows[active], np.unique(
                children[active], return_inverse=True
            )
        return np.concatenate(levels)

    def _choose(self, tree: int, places: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """Select each node's split feature, or ``LEAF``, from the best gain by feature and node."""
        sort_keys = hash_to_uniform(self.feature_draws[:, None] << 31 | places, tree)
        if self.eligible < len(sort_keys):
            gains = gains * (
                sort_keys
                < np.partition(sort_keys, self.eligible, axis=0)[self.eligible]
            )
        best = gains.max(axis=0)
        return np.where(
            best > 0, np.where(gains == best, sort_keys, np.inf).argmin(axis=0), LEAF
        )


def row_sums(examples: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Pack each row's weighted label (real) and weight (imaginary) into one complex number."""
    return weights * (examples["label"] + 1j)


def bin_totals(bins: np.ndarray, sums: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Build a histogram of the ``row_sums`` of the given rows, by feature and bin."""
    num_features = bins.shape[1]
    hist = np.zeros(num_features * BINS, complex)
    offsets = np.arange(num_features) * BINS
    chunk_size = max(1, _CACHED_CELLS // num_features)
    for start in range(0, len(rows), chunk_size):
        chunk = rows[start : start + chunk_size]
        np.add.at(
            hist, (bins[chunk] + offsets).ravel(), sums[chunk].repeat(num_features)
        )
    return hist.reshape(num_features, BINS)


def _split_gains(left_weight, left_total, weight, total):
    """Return a gain proportional to the squared error reduction, or 0 if either child is empty."""
    return (left_total * weight - total * left_weight) ** 2 / np.maximum(
        left_weight * (weight - left_weight), 1
    )


def _midpoint_bin(left_bin, right_bin):
    """Return the threshold bin midway between the occupied bins on either side of a split."""
    return (left_bin + right_bin - 1) // 2


def _split_gains_by_row(
    bins: np.ndarray,
    sums: np.ndarray,
    rows: np.ndarray,
    node: np.ndarray,
    level: np.ndarray,
) -> np.ndarray:
    """Compute the gain of splitting after each row, per feature, with rows sorted by node and bin.

    Deep nodes occupy few bins, so cumulative sums over sorted rows are cheaper than histograms.
    """
    row_bits = len(rows).bit_length()
    row_stats = sums[rows]
    base_keys = node << (row_bits + _BIN_BITS) | np.arange(len(rows))
    base_keys = base_keys.astype(
        np.int32 if base_keys[-1] | BINS << row_bits < 2**31 else np.int64
    )
    weight = level["weight"][node]
    total = level["total"][node]
    offset = (row_stats.cumsum() - row_stats)[node.searchsorted(node)]

    gains = np.empty((len(bins), len(rows)))
    chunk_size = max(1, _CACHED_CELLS // len(rows))
    for start in range(0, len(bins), chunk_size):
        sort_keys = (
            bins[start : start + chunk_size].take(rows, axis=1).astype(base_keys.dtype)
        )
        sort_keys <<= row_bits
        sort_keys |= base_keys
        sort_keys.sort()
        cumsum = row_stats.take(sort_keys & (2**row_bits - 1)).cumsum(axis=1)
        gain = _split_gains(
            cumsum.imag - offset.imag, cumsum.real - offset.real, weight, total
        )
        # Exclude splits between rows in the same bin.
        sort_keys >>= row_bits
        gain[:, :-1] *= sort_keys[:, :-1] != sort_keys[:, 1:]
        gains[start : start + chunk_size] = gain
    return gains
