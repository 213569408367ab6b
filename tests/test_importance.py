"""Test a forest's permutation losses, computed on single-byte bin indices, against direct predictions."""

import numpy as np
import pytest

from platmark.models import trees
from platmark.models.forest import ForestSettings, fit_forest
from tests.helpers import make_numeric_df


def test_permutation_losses_on_byte_bins_match_direct_predictions(spark, monkeypatch):
    def checked_swap_effects(tree, pairs, original_fn=trees.swap_effects):
        if pairs.itemsize > 1:
            raise TypeError("the bins were widened")
        return original_fn(tree, pairs)

    def sum_squared_errors(features):
        tree_predictions = [
            tree["value"][trees.route(tree, features)]
            for tree in forest.members.values()
        ]
        return ((np.mean(tree_predictions, axis=0) - labels) ** 2).sum()

    values = np.random.default_rng(0).normal(size=(200, 3))
    labels = values[:, 0] * values[:, 1]
    df = make_numeric_df(spark, **dict(zip("abc", values.T)), label=labels)
    forest = fit_forest(df, [*"abc"], "geoid", "label", ForestSettings(trees=8))
    examples = forest.examples(df, ["geoid", "label"]).toArrow().sort_by("geoid")
    pairs_df = spark.createDataFrame(
        examples.append_column("donor", examples["features"][::-1])
    )
    monkeypatch.setattr(trees, "swap_effects", checked_swap_effects)
    losses = forest.swap_losses(pairs_df).toPandas().groupby("slot").loss.sum()
    permuted = [
        np.where(np.arange(3) == feature_index, values[::-1], values)
        for feature_index in range(3)
    ]
    assert list(losses) == pytest.approx(
        [sum_squared_errors(x) - sum_squared_errors(values) for x in permuted]
    )
