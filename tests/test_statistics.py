"""Tests for screening, correlation and collinearity against known values and direct regressions."""

import math

import numpy as np
import pytest

from platmark.models.collinearity import eliminate_collinear, variance_inflation
from platmark.models.moments import compute_moments
from platmark.operators import correlations, screening
from platmark.operators.training import CITY_FEATURES
from platmark.queries import screening as queries
from platmark.operators.feature_table import FeatureTable
from tests import brute_force
from tests.effort import measure_shuffle
from tests.helpers import assert_rows_equal, make_numeric_df

X1 = [1, 2, 3, 4, 5, 6, 7, 12]
X2 = [10, 12, 11, 15, 13, 18, 16, 17]
Y = [6, 9, 8, 14, 13, 20, 19, 26]


def test_screening_matches_known_values(spark):
    df = make_numeric_df(
        spark, x1=[*X1, None, 3], y=[*Y, 1, math.nan], flat=[0.1] * 10, void=[None] * 10
    )
    expected = [
        (
            "x1",
            8,
            1.892857,
            4.910714,
            0.955175**2,
            1.598214,
            0.013898,
            0.955175,
            1.154701,
        ),
        ("flat", 9, *[None] * 6, 0.0),
        ("void", 0, *[None] * 7),
    ]
    scores_df = screening.screen_features(
        df.repartition(3), ["x1", "flat", "void"], "y"
    )
    assert_rows_equal(scores_df, expected, 1e-5)


def test_constant_label_has_zero_slope_and_null_correlation(spark):
    scores_df = screening.screen_features(
        make_numeric_df(spark, x=X1, y=[0.1] * 8), ["x"], "y"
    )
    assert_rows_equal(
        scores_df.select("slope", "intercept", "r2", "corr"), [(0.0, 0.1, None, None)]
    )


def test_correlations_use_pairwise_complete_rows(spark):
    df = make_numeric_df(
        spark, a=[1, 2, 3, None], b=[5, 5, math.inf, 6], c=[None, None, None, 1]
    )
    corr_df = correlations.compute_pairwise_correlations(df, ["a", "b", "c"])
    assert corr_df.count() == 9
    expected = [("a", "a", 3, 1.0), ("a", "b", 2, None), ("a", "c", 0, None)]
    assert_rows_equal(corr_df.where("feature_a = 'a'"), expected)


def test_feature_correlations_are_scale_and_shift_invariant(spark):
    df = make_numeric_df(
        spark, tiny=np.multiply(X1, -1e-12), far=np.add(X2, 1e9), Flat=[0.1] * 8
    )
    expected = [
        ("Flat", "far", None, None),
        ("Flat", "tiny", None, None),
        ("far", "tiny", -0.788811, 0.788811),
    ]
    assert_rows_equal(
        correlations.feature_correlations(FeatureTable(df)), expected, 1e-6
    )
    single_row_corr_df = correlations.feature_correlations(
        FeatureTable(df.drop("Flat").limit(1))
    )
    assert_rows_equal(single_row_corr_df, [("far", "tiny", None, None)])


def test_tiled_correlations_match_full_matrix(spark):
    values = np.random.default_rng(0).normal(size=(9, 40))
    names = "abcdefghi"
    feature_table = FeatureTable(make_numeric_df(spark, **dict(zip(names, values))))
    corr_df = correlations.feature_correlations(
        feature_table, tile_features=2, tile_rows=7
    ).drop("abs_corr")
    matrix = np.corrcoef(values)
    assert_rows_equal(
        corr_df,
        [(names[i], names[j], matrix[i, j]) for j in range(9) for i in range(j)],
    )


def test_feature_correlations_do_not_shuffle_raw_values(spark):
    values = np.random.default_rng(0).normal(size=(9, 20_000))
    feature_table = FeatureTable(
        make_numeric_df(spark, **dict(zip("abcdefghi", values))).coalesce(2)
    )
    shuffle_metrics = measure_shuffle(
        spark, lambda: correlations.feature_correlations(feature_table).collect()
    )
    assert 0 < shuffle_metrics.bytes < values.size


def test_trend_points_match_known_values(spark):
    df = make_numeric_df(spark, x=[0, 1, 2], flat=[5, 5, 5], y=[1, 1, 4])
    points_df = screening.compute_trend_points(df, ["x", "flat"], "y", "geoid").drop(
        "geoid"
    )
    fitted_rows = [
        ("x", x, y, 1.5, 0.5, 0.5 + 1.5 * x)
        for x, y in [(0.0, 1.0), (1.0, 1.0), (2.0, 4.0)]
    ]
    assert_rows_equal(
        points_df,
        [*fitted_rows, *(("flat", 5.0, y, None, None, None) for y in (1.0, 1.0, 4.0))],
    )


def test_vif_matches_known_values_regardless_of_scale(spark):
    moments = compute_moments(
        make_numeric_df(spark, a=np.multiply(X1, 1e-9), b=np.multiply(X2, 1e9)),
        ["a", "b"],
    )
    assert variance_inflation(moments) == pytest.approx({"a": 5.577495, "b": 5.577495})
    assert variance_inflation(moments, True) == pytest.approx(
        {"a": 2.647059, "b": 2.647059}
    )


def test_vif_is_infinite_only_for_collinear_features(spark):
    columns = {
        "a": X1,
        "b": X2,
        "c": np.add(X1, X2),
        "y": Y,
        "flat": [3] * 8,
        "zero": [0] * 8,
    }
    moments = compute_moments(
        make_numeric_df(spark, **columns).repartition(3), list(columns)
    )
    vifs = variance_inflation(moments, centered=True)
    finite_vif = pytest.approx(
        brute_force.compute_vif(np.transpose([X1, X2, Y]), 2, True)
    )
    assert list(vifs.values()) == [math.inf, math.inf, math.inf, finite_vif, None, None]

    dropped_rounds = {
        result.feature: result.dropped_round for result in eliminate_collinear(moments)
    }
    assert dropped_rounds == {
        "flat": 0,
        "zero": 0,
        "c": 1,
        "y": 2,
        "a": None,
        "b": None,
    }


@pytest.mark.parametrize("rows", [0, 1, 12, 24, 25, 26, 27, 40])
@pytest.mark.parametrize("centered", [False, True])
def test_vif_with_row_count_near_feature_count(spark, cities, rows, centered):
    sample_pdf = cities.sort_values("geoid")[list(CITY_FEATURES)].head(rows)
    vifs = variance_inflation(
        compute_moments(make_numeric_df(spark, **sample_pdf), CITY_FEATURES), centered
    )
    expected = [
        brute_force.compute_vif(sample_pdf, index, centered) if rows else None
        for index in range(25)
    ]
    assert_rows_equal(vifs.items(), zip(CITY_FEATURES, expected), 1e-6)


def test_compute_moments_rejects_missing_values(spark):
    with pytest.raises(ValueError, match="b has missing"):
        compute_moments(make_numeric_df(spark, a=[1, 2], b=[1, None]), ["a", "b"])


def test_feature_vif_matches_direct_regressions(spark, shared_builds, data_dir, cities):
    train_pdf = cities[cities.split == "train"][list(CITY_FEATURES)]
    expected = [
        (
            name,
            brute_force.compute_vif(train_pdf, index, False),
            brute_force.compute_vif(train_pdf, index, True),
        )
        for index, name in enumerate(CITY_FEATURES)
    ]
    assert_rows_equal(queries.feature_vif(spark, data_dir), expected)


def test_vif_elimination_drops_highest_vif_each_round(
    spark, shared_builds, data_dir, cities
):
    results_pdf = (
        queries.vif_elimination(spark, data_dir).toPandas().sort_values("dropped_round")
    )
    assert sorted(results_pdf.feature) == sorted(CITY_FEATURES)
    remaining_pdf = cities[cities.split == "train"][list(CITY_FEATURES)]
    for feature, dropped_round, reported_vif in results_pdf.itertuples(index=False):
        vifs = {
            name: brute_force.compute_vif(remaining_pdf, index, True)
            for index, name in enumerate(remaining_pdf)
        }
        if dropped_round == 0:
            assert vifs[feature] is None
        elif dropped_round > 0:
            assert 10 < reported_vif == pytest.approx(max(vifs.values()), rel=1e-4)
        else:
            assert 10 >= reported_vif == pytest.approx(vifs[feature])
            continue
        remaining_pdf = remaining_pdf.drop(columns=feature)
