"""Test the linear model and its queries against a NumPy reference implementation."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, when

from platmark import Sources
from platmark.models import evaluation
from platmark.models.importance import permutation_importance
from platmark.models.linear import fit_linear
from platmark.operators.market import build_city_supply
from platmark.plans.dataset import LINEAR_FEATURES, Dataset
from platmark.plans.linear_study import (
    fit_sales_regression,
    predict_new_markets,
    rank_markets,
)
from platmark.plans.parcel_study import VALUE_LABEL, VALUE_FEATURES
from platmark.queries import cross_checks
from platmark.queries import linear as queries
from tests import brute_force
from tests.helpers import assert_rows_equal, run_duckdb_query, make_numeric_df

pytestmark = pytest.mark.usefixtures("shared_builds")

FEATURES = list(LINEAR_FEATURES)
PARAMS = ["intercept", *FEATURES]
X1 = [1, 2, 3, 4, 5, 6, 7, 12]
X2 = [10, 12, 11, 15, 13, 18, 16, 17]
Y = [6, 9, 8, 14, 13, 20, 19, 26]


@pytest.fixture(scope="module")
def train(cities):
    return cities[cities.split == "train"]


@pytest.fixture(scope="module")
def held_out(cities):
    return cities[cities.split == "test"]


@pytest.fixture(scope="module")
def fitted(train):
    return brute_force.fit_least_squares(train[FEATURES], train.sales)


def run_reference_query(input_dir, query_name):
    return run_duckdb_query(
        input_dir, cross_checks.build_statement(query_name)
    ).to_pandas()


def test_known_coefficients_and_metrics(spark):
    df = make_numeric_df(spark, x1=X1, x2=X2, y=Y)
    expected_params = {"intercept": -6.853992, "x1": 1.157563, "x2": 1.102941}
    assert fit_linear(df, ["x1", "x2"], "y").parameters() == pytest.approx(
        expected_params
    )

    split_col = when(col("geoid") < "0000006", "train").otherwise("test")
    model = fit_linear(df.where(split_col == "train"), ["x1", "x2"], "y")
    metrics_df = evaluation.exam(
        evaluation.predictions(model, df, "geoid", "y", split_col)
    )
    assert_rows_equal(
        metrics_df, [(6, 2, -1.716216, 1.716216, 0.704089, 7.159240)], 1e-5
    )


@pytest.mark.parametrize("rows", [1, 2, 3, 8])
def test_rank_deficient_fit_returns_minimum_norm_solution(spark, rows):
    features = pd.DataFrame(
        {"a": X1, "b": np.multiply(X1, 1_000), "c": X2, "flat": 0.1}
    ).head(rows)
    model = fit_linear(
        make_numeric_df(spark, **features, y=Y).repartition(3), list(features), "y"
    )
    expected = brute_force.fit_least_squares(features, Y[:rows])
    assert list(model.parameters().values()) == pytest.approx(
        expected, rel=1e-9, abs=1e-11
    )
    assert model.parameters()["flat"] == 0


def test_missing_feature_column_raises(spark):
    with pytest.raises(ValueError, match="'mfi'"):
        fit_linear(make_numeric_df(spark, x=X1, y=Y), ["x", "mfi"], "y")


def test_coefficients(spark, data_dir, fitted):
    assert_rows_equal(queries.linear_coefficients(spark, data_dir), zip(PARAMS, fitted))


def test_predictions(spark, data_dir, cities, fitted):
    predicted = brute_force.predict(fitted, cities[FEATURES])
    sales_bounds = (
        cities.groupby("split").sales.transform(agg_name) for agg_name in ("min", "max")
    )
    expected = zip(cities.geoid, cities.split, cities.sales, predicted, *sales_bounds)
    assert_rows_equal(queries.linear_predictions(spark, data_dir), expected)


def test_holdout_evaluation(spark, built, data_dir, train, held_out, fitted):
    metrics = brute_force.exam(
        held_out.sales, brute_force.predict(fitted, held_out[FEATURES])
    )
    expected = [("linear", len(train), len(held_out), *metrics)]
    assert_rows_equal(queries.linear_final_exam(spark, data_dir), expected)
    saved_df = built(data_dir)["linear_predictions"].read().where("split = 'test'")
    assert_rows_equal(
        saved_df.select("geoid", "actual"), zip(held_out.geoid, held_out.sales)
    )


def test_report(spark, built, data_dir, train, fitted):
    x, n = train[FEATURES], len(train)
    _, mae, r2, _ = brute_force.exam(train.sales, brute_force.predict(fitted, x))
    corr_matrix = x.corr().replace(math.nan, None)
    expected = [
        *(
            ("coefficient", name, "", value)
            for name, value in zip(PARAMS, fitted.round(2))
        ),
        *(
            ("correlation", a, b, corr_matrix[a][b])
            for a, b in product(FEATURES, repeat=2)
        ),
        *(
            ("vif", name, "", brute_force.compute_vif(x, index, False))
            for index, name in enumerate(FEATURES)
        ),
        ("fit", "mae", "", mae),
        ("fit", "adjusted_r2", "", 1 - (1 - r2) * (n - 1) / (n - 7)),
    ]
    assert_rows_equal(queries.linear_report(spark, data_dir), expected)

    params_df = spark.read.csv(built(data_dir)["linear_params"].folders(), header=True)
    assert_rows_equal(
        params_df.selectExpr("param", "double(value)"),
        zip(FEATURES, fitted[1:].round(2)),
    )


def test_price_growth_variant(spark, data_dir, train, held_out):
    expected = []
    for variant, features in [
        ("base", FEATURES),
        ("with_pricegrowth", [*FEATURES, "pricegrowth"]),
    ]:
        coefficients = brute_force.fit_least_squares(train[features], train.sales)
        r2 = brute_force.r2(
            train.sales, brute_force.predict(coefficients, train[features])
        )
        adjusted_r2 = 1 - (1 - r2) * (len(train) - 1) / (len(train) - len(features) - 1)
        metrics = brute_force.exam(
            held_out.sales, brute_force.predict(coefficients, held_out[features])
        )
        price_growth_coef = None if variant == "base" else coefficients[-1]
        expected.append(
            (
                variant,
                len(features),
                price_growth_coef,
                r2,
                adjusted_r2,
                metrics[2],
                metrics[1],
            )
        )
    assert_rows_equal(queries.linear_price_growth_variant(spark, data_dir), expected)


@pytest.mark.parametrize("inputs", ["data_dir", "spoilt_dir"])
def test_models_by_state(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    pdf = run_reference_query(input_dir, "training_table").merge(
        run_reference_query(input_dir, "train_test_split")
    )
    pdf = pdf[pdf.split == "train"].merge(
        run_reference_query(input_dir, "city_dimension")
    )
    expected = [
        (state, param, value, len(state_pdf))
        for state, state_pdf in pdf.groupby("state")
        if len(state_pdf) >= 8
        for param, value in zip(
            PARAMS, brute_force.fit_least_squares(state_pdf[FEATURES], state_pdf.sales)
        )
    ]
    assert_rows_equal(queries.linear_models_by_state(spark, input_dir), expected)


def test_new_markets(spark, data_dir, fitted):
    markets = run_reference_query(data_dir, "market_features").merge(
        run_reference_query(data_dir, "city_presence_flags")
    )
    markets = markets.merge(run_reference_query(data_dir, "sales_target"), how="left")
    markets = (
        markets[markets.sales.isna()]
        .fillna({"percprodbuilder": 0})
        .dropna(subset=FEATURES)
    )
    markets = markets.sort_values(["medfamincome", "popgrowth2010"]).drop_duplicates(
        "geoid"
    )
    markets["predicted"] = brute_force.predict(fitted, markets[FEATURES])
    ranks = (
        markets.groupby("state")
        .predicted.rank(method="min", ascending=False)
        .astype(int)
    )
    expected = zip(markets.geoid, markets.city, markets.state, markets.predicted, ranks)
    assert_rows_equal(queries.score_new_markets(spark, data_dir), expected)


def test_model_with_fewer_features_scores_more_new_markets(spark, built, data_dir):
    dataset = Dataset.load(built(data_dir))
    sources = Sources.from_folder(spark, data_dir)
    model = fit_sales_regression(dataset, ["percprodbuilder"])
    target_df = dataset.workspace["sales_target"].read()
    ranked_df = rank_markets(
        predict_new_markets(model, build_city_supply(sources), target_df, sources)
    )
    unlabelled = run_reference_query(data_dir, "target_feature_match").query(
        "outcome == 'city_only'"
    )
    assert_rows_equal(ranked_df.select("geoid"), zip(unlabelled.geoid))


def test_importance_is_near_expected_value_and_deterministic(
    spark, data_dir, train, fitted
):
    ranking_df = queries.linear_permutation_importance(spark, data_dir)
    expected_importances = (
        2 * fitted[1:] ** 2 * train[FEATURES].var() / train.sales.var()
    )
    for feature, importance, _ in ranking_df.collect():
        expected = expected_importances[feature]
        tolerance = (
            2 * math.sqrt(expected * (2 + expected) / (len(train) - 1)) + 0.2 * expected
        )
        assert abs(importance - expected) <= tolerance
    assert [row.rank for row in ranking_df.orderBy(desc("importance")).collect()] == [
        *range(1, 7)
    ]
    assert_rows_equal(
        queries.linear_permutation_importance(spark, data_dir), ranking_df, 1e-12
    )


def test_importance_detects_feature_that_is_constant_within_partitions(spark):
    df = spark.range(4_000, numPartitions=8).selectExpr(
        "id", "double(id DIV 500) AS step", "1D AS flat", "double(id DIV 500) AS y"
    )
    model = fit_linear(df, ["flat", "step"], "y")
    ranking = permutation_importance(model, df, "id", "y", seed=1)
    assert ranking == [("step", pytest.approx(2, rel=0.03), 1), ("flat", 0, 2)]


def test_parcel_value_regression(spark, spoilt_dir):
    parcels = pd.read_parquet(
        f"{spoilt_dir}/parcels.parquet", columns=[VALUE_LABEL, *VALUE_FEATURES]
    )
    parcels = parcels[np.isfinite(parcels).all(axis=1)]
    x, n = parcels[list(VALUE_FEATURES)], len(parcels)
    coefficients = brute_force.fit_least_squares(x, parcels[VALUE_LABEL])
    _, mae, r2, _ = brute_force.exam(
        parcels[VALUE_LABEL], brute_force.predict(coefficients, x)
    )
    metrics = {
        "n": float(n),
        "mae": mae,
        "r2": r2,
        "adjusted_r2": 1 - (1 - r2) * (n - 1) / (n - 5),
    }
    expected = [*zip(["intercept", *VALUE_FEATURES], coefficients), *metrics.items()]
    assert_rows_equal(queries.parcel_value_regression(spark, spoilt_dir), expected)
