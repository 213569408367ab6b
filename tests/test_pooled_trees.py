"""Tests that trees trained on pooled rows, and their bootstrap samples, match MLlib."""

import numpy as np
import pytest

from platmark.models import pooled_trees, shallow_forest
from platmark.models.forest import ForestSettings
from platmark.models.sampling import PoissonSampler, jump_polynomials
from tests.helpers import assert_rows_equal, make_numeric_df


@pytest.mark.parametrize("seed", [101, -7, 2**40 + 2**31])
def test_poisson_sampler_matches_mllib_across_batch_sizes(spark, seed):
    poisson = spark._jvm.org.apache.commons.math3.distribution.PoissonDistribution(1.0)
    poisson.reseedRandomGenerator(seed)
    batch_sizes = [1, 0, 3_000, 150_000, 7, 50_000]
    expected = spark._jvm.java.util.Arrays.toString(poisson.sample(sum(batch_sizes)))
    sampler = PoissonSampler(seed, jump_polynomials())
    samples = np.concatenate([sampler.take(size) for size in batch_sizes])
    assert np.array_equal(samples, np.array(expected[1:-1].split(", "), int))


@pytest.mark.parametrize("count", [1, 6_000])
def test_pooled_trees_match_mllib_with_skewed_data_and_small_pools(
    spark, monkeypatch, count
):
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(2, count)) * (rng.random(count) < 0.5)
    df = make_numeric_df(spark, a=a, b=b, y=a + np.sin(3 * b) + rng.normal(size=count))
    fit_args = df, ["a", "b"], "y", 3, ForestSettings(trees=8)
    mllib_forest = shallow_forest.fit_shallow_forest(*fit_args)

    monkeypatch.setattr(shallow_forest, "_MIN_POOLED_ROWS", 1)
    for name, size in {
        "_POOL_CELLS": 100,
        "_POOL_ROWS": 2_000,
        "_PART_ROWS": 50,
    }.items():
        monkeypatch.setattr(pooled_trees, name, size)
    pooled_forest = shallow_forest.fit_shallow_forest(*fit_args)
    assert isinstance(pooled_forest.model, pooled_trees.PooledTrees)
    assert_rows_equal(
        pooled_forest.predict(df, ["geoid"]), mllib_forest.predict(df, ["geoid"])
    )
