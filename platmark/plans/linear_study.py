"""Reporting, evaluation, variants and new-market scoring for the linear sales model."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, col, lit

from platmark.functions.statistics import adjusted_r2, mean_absolute_error, r2
from platmark.models.collinearity import eliminate_collinear, variance_inflation
from platmark.models.evaluation import actual_and_predicted_for_side
from platmark.models.linear import LinearModel, fit_linear, solve_least_squares
from platmark.models.moments import compute_moments, compute_moments_by_group
from platmark.operators.market import MARKET_FEATURES, build_market_summary
from platmark.operators.ordering import with_rank
from platmark.operators.splits import TEST, TRAIN
from platmark.operators.training import KEY, LABEL, find_unlabelled_markets
from platmark.plans.dataset import Dataset
from platmark.rules import DEFAULT_RULES, Rules
from platmark.runtime import materialize, create_local_dataframe
from platmark.sources.tables import Sources


def fit_sales_regression(
    dataset: Dataset, features: Sequence[str] | None = None
) -> LinearModel:
    """Fit the linear sales model on the training set, using the configured features by default."""
    features = dataset.models.linear_features if features is None else features
    dataset.train_table.require(features)
    return fit_linear(dataset.train, features, LABEL)


def select_features(dataset: Dataset) -> DataFrame:
    """Drop the most inflated feature until none is; store the rest as ``independent_features``."""
    results = eliminate_collinear(compute_moments(dataset.train, dataset.features))
    schema = "feature string, dropped_round int, vif double"
    results_df = create_local_dataframe(dataset.workspace.spark, results, schema)
    dataset.workspace["independent_features"].replace(
        results_df.where("dropped_round IS NULL").coalesce(1)
    )
    return results_df


def build_coefficient_table(dataset: Dataset, model: LinearModel) -> DataFrame:
    """Return the model's intercept and unrounded coefficients as ``(param, value)`` rows."""
    spark = dataset.workspace.spark
    return create_local_dataframe(
        spark, model.parameters().items(), "param string, value double"
    )


def linear_report(dataset: Dataset) -> DataFrame:
    """Return rounded coefficients, feature correlations, VIFs and training metrics in long format.

    Also writes the feature coefficients to the CSV table ``linear_params``.
    """
    features = dataset.models.linear_features
    moments = compute_moments(dataset.train, [*features, LABEL])
    model = solve_least_squares(moments, features, LABEL)
    coefficients_df = build_coefficient_table(dataset, model).withColumn(
        "value", bround("value", 2)
    )
    slopes_df = coefficients_df.where(col("param") != "intercept").coalesce(1)
    dataset.workspace["linear_params"].replace(slopes_df, format="csv")

    vifs = variance_inflation(moments.select(features))
    collinearity_rows = [
        *(
            ("correlation", a, b, moments.correlation(a, b))
            for a, b in product(features, repeat=2)
        ),
        *(("vif", name, "", vif) for name, vif in vifs.items()),
    ]
    schema = "section string, name string, other string, value double"
    actual = col(LABEL)
    predicted = col("predicted")
    metrics_df = model.predict(dataset.train, [LABEL]).agg(
        mean_absolute_error(actual, predicted).alias("mae"),
        adjusted_r2(actual, predicted, len(features)).alias("adjusted_r2"),
    )
    return (
        coefficients_df.selectExpr(
            "'coefficient' AS section", "param AS name", "'' AS other", "value"
        )
        .union(
            create_local_dataframe(dataset.workspace.spark, collinearity_rows, schema)
        )
        .union(
            metrics_df.unpivot([], None, "name", "value").selectExpr(
                "'fit'", "name", "''", "value"
            )
        )
    )


def evaluate_linear_model(
    dataset: Dataset, features: Sequence[str] | None = None
) -> DataFrame:
    """Fit the linear model and return its test set metrics."""
    return dataset.exam("linear", fit_sales_regression(dataset, features))


def evaluate_extra_feature(dataset: Dataset, extra_feature: str) -> DataFrame:
    """Compare train and test metrics with and without ``extra_feature``. One pass fits both models."""
    features = [
        name for name in dataset.models.linear_features if name != extra_feature
    ]
    moments = compute_moments(dataset.train, [*features, extra_feature, LABEL])
    train_columns = actual_and_predicted_for_side(TRAIN)
    test_columns = actual_and_predicted_for_side(TEST)

    def evaluate_variant(variant: str, feature_names: Sequence[str]) -> DataFrame:
        model = solve_least_squares(moments, feature_names, LABEL)
        return dataset.predictions(model).agg(
            lit(variant).alias("variant"),
            lit(len(feature_names)).alias("n_features"),
            lit(model.parameters().get(extra_feature))
            .cast("double")
            .alias(f"{extra_feature}_coefficient"),
            r2(*train_columns).alias("train_r2"),
            adjusted_r2(*train_columns, len(feature_names)).alias("adjusted_r2"),
            r2(*test_columns).alias("test_r2"),
            mean_absolute_error(*test_columns).alias("test_mae"),
        )

    return evaluate_variant("base", features).union(
        evaluate_variant(f"with_{extra_feature}", [*features, extra_feature])
    )


def fit_models_by_state(dataset: Dataset, cities_df: DataFrame) -> DataFrame:
    """Fit a model for each state with more cities than parameters and return the coefficients."""
    features = dataset.models.linear_features
    with_state_df = dataset.train.join(cities_df.select(KEY, "state"), KEY)
    rows = [
        (state, param, value, moments.rows)
        for state, moments in compute_moments_by_group(
            with_state_df, "state", [*features, LABEL]
        ).items()
        if moments.rows > len(features) + 1
        for param, value in solve_least_squares(moments, features, LABEL)
        .parameters()
        .items()
    ]
    schema = "state string, param string, value double, n long"
    return create_local_dataframe(dataset.workspace.spark, rows, schema)


def predict_new_markets(
    model: LinearModel,
    supply_df: DataFrame,
    target_df: DataFrame,
    sources: Sources,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict sales for the cities from ``build_city_supply`` that are not in ``target_df``.

    Only the model's features are required; a city may have missing values in other columns.
    """
    required_features = [name for name in model.features if name in MARKET_FEATURES]
    summary_df = build_market_summary(supply_df, sources, rules, required_features)
    candidates_df = find_unlabelled_markets(
        summary_df, target_df, sources["presence"], model.features, rules
    )
    return model.predict(candidates_df, [KEY, "city", "state"]).dropna(
        subset="predicted"
    )


def rank_markets(scored_df: DataFrame) -> DataFrame:
    """Rank the output of ``predict_new_markets`` by predicted sales within each state."""
    return with_rank(materialize(scored_df), "predicted", ["state"])
