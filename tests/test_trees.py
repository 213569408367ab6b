"""Tests for the executor-side tree code, checked against brute-force implementations."""

import math
import tracemalloc

import numpy as np
import pytest

from platmark.models import cuts, trees
from platmark.models.binning import BINS
from platmark.models.blocks import example_dtype
from platmark.models.cuts import SplitRule
from platmark.models.growth import group_leaves, link_nodes
from tests import brute_force


def sample(seed, rows=60):
    """Generate binned features, noisy labels and bootstrap weights.

    The features include tied values, a constant column and a perfectly anticorrelated pair.
    """
    rng = np.random.default_rng(seed)
    (fine, noise), coarse = rng.integers(BINS, size=(2, rows)), rng.integers(
        4, size=rows
    )
    features = np.column_stack([fine, coarse, 3 - coarse, np.ones(rows, int), noise])
    labels = 10_000 * fine * coarse + rng.integers(10**6, size=rows)
    return features, labels, rng.poisson(1, rows)


def make_split_rule(features, depth=29, eligible=None):
    return SplitRule(np.arange(features.shape[1]), eligible or features.shape[1], depth)


def fit_tree(features, labels, weights, **options):
    examples = np.zeros(len(labels), example_dtype(features.shape[1]))
    examples["bins"], examples["label"] = features, labels
    nodes = make_split_rule(features, **options).finish(
        0, 1, examples[weights > 0], weights[weights > 0]
    )
    return link_nodes(nodes, nodes["bin"], nodes["total"] / nodes["weight"])


def predict(tree, features):
    return tree["value"][trees.route(tree, features)]


@pytest.mark.parametrize("depth", [1, 2, 4, 29])
@pytest.mark.parametrize("seed", range(8))
def test_fitted_tree_matches_exhaustive_search(seed, depth):
    features, labels, weights = sample(seed)
    in_bag = weights > 0
    expected = brute_force.compute_tree_predictions(
        features[in_bag], labels[in_bag], weights[in_bag], depth
    )
    tree = fit_tree(features, labels, weights, depth=depth)
    assert predict(tree, features[in_bag]) == pytest.approx(expected)
    assert list(trees.pruned(fit_tree(features, labels, weights), depth)) == list(tree)


@pytest.mark.parametrize("eligible", [2, 5])
@pytest.mark.parametrize("seed", range(8))
def test_histogram_split_matches_row_level_split(seed, eligible):
    features, labels, weights = sample(seed, rows=12)
    histograms = (
        [np.bincount(column, w, BINS) for column in features.T]
        for w in (weights, weights * labels)
    )
    nodes = make_split_rule(features, eligible=eligible).cut(
        0, 1, *map(np.array, histograms)
    )
    expected = fit_tree(features, labels, weights, depth=1, eligible=eligible)
    assert list(
        link_nodes(nodes, nodes["bin"], nodes["total"] / nodes["weight"])
    ) == list(expected)


@pytest.mark.parametrize(("depth", "eligible"), [(2, 5), (9, 2), (29, 5)])
def test_histogram_splits_match_sort_based_splits_on_large_nodes(
    monkeypatch, depth, eligible
):
    training_data = sample(0, rows=20_000)
    histogram_tree = fit_tree(*training_data, depth=depth, eligible=eligible)
    monkeypatch.setattr(cuts, "_NODE_CELLS", 10**9)
    assert (
        histogram_tree.tobytes()
        == fit_tree(*training_data, depth=depth, eligible=eligible).tobytes()
    )


def test_subtree_training_peak_memory_is_under_twice_input_size():
    rng = np.random.default_rng(0)
    examples = np.zeros(40_000, example_dtype(200))
    examples["bins"] = rng.integers(BINS, size=(40_000, 200))
    examples["label"] = rng.integers(10**6, size=40_000)
    tracemalloc.start()
    try:
        make_split_rule(examples["bins"], depth=4).finish(
            0, 1, examples, np.ones(40_000, int)
        )
        assert tracemalloc.get_traced_memory()[1] < 2 * examples.nbytes
    finally:
        tracemalloc.stop()


def test_groups_leaves_with_same_rows_up_to_capacity():
    def make_stump(feature):
        children = [(node_id, trees.LEAF, 0, 50, 0) for node_id in (2, 3)]
        return np.array([(1, feature, 4, 100, 0), *children], cuts.GROWN_NODE_DTYPE)

    stumps = dict(enumerate(map(make_stump, [0, 1, 0, 1])))
    sample_rows = np.array([*np.ndindex(10, 10)])
    routing_trees = {
        tree_id: link_nodes(nodes, nodes["bin"]) for tree_id, nodes in stumps.items()
    }
    leaves = {tree_id: nodes[1:] for tree_id, nodes in stumps.items()}
    groups = group_leaves(routing_trees, leaves, sample_rows, room=60, tasks=1)
    expected = [
        [(tree_id, [node_id]), (tree_id + 2, [node_id])]
        for tree_id in (0, 1)
        for node_id in (2, 3)
    ]
    assert sorted(sorted(group.leaves.items()) for group in groups) == expected


def test_routing_reaches_leaves_at_any_depth_without_filtering_rows(monkeypatch):
    def find_leaf(row, node=0):
        _, feature, left, threshold, _ = tree[node]
        return (
            node
            if feature == trees.LEAF
            else find_leaf(row, left + (row[feature] > threshold))
        )

    tree, (features, _, _) = fit_tree(*sample(0, rows=500)), sample(1, rows=500)
    monkeypatch.delattr(np, "flatnonzero")
    assert list(trees.route(tree, features)) == [find_leaf(row) for row in features]


def test_constant_labels_or_features_are_not_split():
    features, labels, weights = sample(0)
    assert len(fit_tree(features, np.full(60, 7), weights)) == 1
    assert len(fit_tree(np.ones((60, 2), int), labels, weights)) == 1


def test_feature_subsampling_skips_ineligible_features():
    features, _, weights = sample(0, rows=500)
    full_splits, subset_splits = (
        fit_tree(features, features[:, 0], weights, eligible=n)["feature"]
        for n in (5, 2)
    )
    assert (
        set(full_splits[:15]) == {0}
        and 0.25 < np.mean(subset_splits[subset_splits != trees.LEAF] == 0) < 0.65
    )


@pytest.mark.parametrize("seed", range(4))
def test_swap_effects_match_predictions_on_permuted_features(seed):
    features, labels, weights = sample(seed, rows=200)
    tree = fit_tree(features, labels, weights)
    permuted = features[::-1]
    predictions, flat_indices, effects = trees.swap_effects(
        tree, np.stack([features, permuted], axis=2)
    )
    deltas = np.bincount(flat_indices, effects, minlength=features.size).reshape(
        features.shape
    )
    for feature_index in range(features.shape[1]):
        swapped = np.where(
            np.arange(features.shape[1]) == feature_index, permuted, features
        )
        assert predictions + deltas[:, feature_index] == pytest.approx(
            predict(tree, swapped)
        )


def test_bootstrap_weights_are_independent_poisson_counts():
    first, second = (
        trees.bootstrap_weights(np.arange(200_000), tree_id) for tree_id in (0, 1)
    )
    stats = (
        first.mean(),
        first.var(),
        np.mean(first == 0),
        np.corrcoef(first, second)[0, 1],
    )
    assert stats == pytest.approx((1, 1, math.exp(-1), 0), abs=0.015)
