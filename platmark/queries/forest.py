"""Queries that predict sales with the random forest model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platmark.plans import forest_study, parcel_study
from platmark.queries.inputs import (
    DEFAULT_QUERY_CONFIG,
    QueryConfig,
    get_base_dataset,
    get_enriched_dataset,
    get_model_datasets,
    read_tables,
)


def forest_predictions(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return actual and predicted sales for each enriched city, using the configured or default features."""
    _, dataset = get_model_datasets(spark, data_dir, setup)
    return dataset.predictions(forest_study.fit_sales_forest(dataset))


def forest_final_exam(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the random forest's test set metrics."""
    return forest_study.evaluate_forest(
        get_enriched_dataset(spark, data_dir, setup)
    ).drop("n_features")


def forest_oob_score(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the out-of-bag prediction for each training city, with the overall out-of-bag R2."""
    _, dataset = get_model_datasets(spark, data_dir, setup)
    return forest_study.predict_out_of_bag(
        dataset, forest_study.fit_sales_forest(dataset)
    )


def forest_permutation_importance(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Rank the random forest's features by permutation importance."""
    _, dataset = get_model_datasets(spark, data_dir, setup)
    importances_df = dataset.importances(forest_study.fit_sales_forest(dataset))
    return importances_df.withColumn("unhelpful", col("importance") <= 0)


def forest_feature_elimination(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the feature importances from each round of recursive feature elimination."""
    return forest_study.select_features(get_enriched_dataset(spark, data_dir, setup))


def forest_selected_exam(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return test set metrics for a forest fitted on the features retained after elimination."""
    dataset = get_enriched_dataset(spark, data_dir, setup)
    forest_study.select_features(dataset)
    return forest_study.evaluate_selected_features(dataset)


def forest_tuning(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Compare six hyperparameter combinations by out-of-bag R2, with test metrics for the best only."""
    return forest_study.tune_hyperparameters(
        get_enriched_dataset(spark, data_dir, setup)
    )


def performer_classifier(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return each city's predicted probability of being a strong market."""
    return forest_study.classify_performers(
        get_base_dataset(spark, data_dir, setup), setup.rules
    )


def parcel_value_forest(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return actual and predicted market values from a parcel-level random forest."""
    (parcels_df,) = read_tables(spark, data_dir, "parcels")
    settings = replace(setup.models.forest, seed=setup.rules.seed)
    return parcel_study.run_value_forest(
        parcels_df, rules=setup.rules, settings=settings
    )
