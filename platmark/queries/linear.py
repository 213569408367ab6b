"""Linear regression queries for modelling sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platmark.models.evaluation import with_actual_range
from platmark.operators.market import build_city_supply
from platmark.plans import linear_study, parcel_study
from platmark.plans.dataset import Dataset
from platmark.plans.features import build_training_table
from platmark.queries.inputs import (
    DEFAULT_QUERY_CONFIG,
    QueryConfig,
    get_base_dataset,
    read_cities_and_tables,
    read_tables,
)
from platmark.runtime import materialize
from platmark.sources.store import Workspace
from platmark.sources.tables import TRAINING_TABLES, Sources


def linear_coefficients(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the model's intercept and coefficients at full precision."""
    dataset = get_base_dataset(spark, data_dir, setup)
    return linear_study.build_coefficient_table(
        dataset, linear_study.fit_sales_regression(dataset)
    )


def linear_report(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Report the model's rounded coefficients, feature collinearity and training metrics."""
    return linear_study.linear_report(get_base_dataset(spark, data_dir, setup))


def linear_predictions(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return actual and predicted sales per city, with the identity line for reference."""
    dataset = get_base_dataset(spark, data_dir, setup)
    return with_actual_range(
        dataset.predictions(linear_study.fit_sales_regression(dataset))
    )


def linear_final_exam(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Evaluate the model on the held-out test set."""
    return linear_study.evaluate_linear_model(
        get_base_dataset(spark, data_dir, setup)
    ).drop("n_features")


def linear_permutation_importance(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Rank the model's features by permutation importance."""
    dataset = get_base_dataset(spark, data_dir, setup)
    return dataset.importances(linear_study.fit_sales_regression(dataset))


def linear_price_growth_variant(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Evaluate whether adding price growth as a feature improves the model."""
    return linear_study.evaluate_extra_feature(
        get_base_dataset(spark, data_dir, setup), "pricegrowth"
    )


def linear_models_by_state(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Fit a separate model per state to compare coefficients across states."""
    (cities_df,) = read_cities_and_tables(spark, data_dir, setup=setup)
    return linear_study.fit_models_by_state(
        get_base_dataset(spark, data_dir, setup), cities_df
    )


def score_new_markets(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Rank unlabelled cities by predicted sales within each state."""
    sources = Sources.from_folder(spark, data_dir)
    rules = setup.rules
    sources.check(*TRAINING_TABLES)
    supply_df = materialize(build_city_supply(sources, rules))
    if setup.study:
        dataset = get_base_dataset(spark, data_dir, setup)
    else:
        workspace = Workspace.scratch(spark)
        build_training_table(sources, workspace, rules, supply_df)
        dataset = Dataset.load(workspace, rules, setup.models)
    model = linear_study.fit_sales_regression(dataset)
    target_df = dataset.workspace["sales_target"].read()
    return linear_study.rank_markets(
        linear_study.predict_new_markets(model, supply_df, target_df, sources, rules)
    )


def parcel_value_regression(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Fit a parcel-level linear regression of market value on assessment data."""
    return parcel_study.run_value_regression(*read_tables(spark, data_dir, "parcels"))
