"""Feature screening queries: trends, skewness, correlation and collinearity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platmark.models.collinearity import variance_inflation
from platmark.models.moments import compute_moments
from platmark.operators import correlations, screening
from platmark.operators.training import KEY, LABEL
from platmark.plans import linear_study
from platmark.plans.parcel_study import VALUE_LABEL
from platmark.queries.inputs import (
    DEFAULT_QUERY_CONFIG,
    QueryConfig,
    get_base_dataset,
    get_enriched_dataset,
    read_tables,
)
from platmark.runtime import create_local_dataframe
from platmark.sources.schemas import PARCEL_MEASURES


def feature_trend_lines(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return scatter points and a trend line of sales against each linear model feature."""
    dataset = get_base_dataset(spark, data_dir, setup)
    return screening.compute_trend_points(
        dataset.train, dataset.models.linear_features, LABEL, KEY
    )


def feature_skewness(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Compute the skewness of each city feature."""
    dataset = get_base_dataset(spark, data_dir, setup)
    return screening.compute_feature_skewness(dataset.train, dataset.features, LABEL)


def feature_screening(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Evaluate a univariate linear regression of sales on each enriched feature."""
    dataset = get_enriched_dataset(spark, data_dir, setup)
    return screening.screen_table(dataset.train_table, LABEL).drop("skewness")


def feature_correlations(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Compute pairwise correlations between enriched features to identify redundant ones."""
    dataset = get_enriched_dataset(spark, data_dir, setup)
    return correlations.feature_correlations(dataset.train_table)


def feature_vif(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Compute the uncentered and centered variance inflation factor (VIF) of each city feature."""
    dataset = get_base_dataset(spark, data_dir, setup)
    moments = compute_moments(dataset.train, dataset.features)
    uncentered_vif = variance_inflation(moments)
    centered_vif = variance_inflation(moments, centered=True)
    rows = [
        (name, uncentered_vif[name], centered_vif[name]) for name in dataset.features
    ]
    return create_local_dataframe(
        spark, rows, "feature string, vif double, vif_centered double"
    )


def vif_elimination(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Iteratively eliminate high-VIF city features and report the elimination order."""
    return linear_study.select_features(get_base_dataset(spark, data_dir, setup))


def parcel_measure_screening(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Report each parcel measure's skewness and its univariate fit to market value."""
    (parcels_df,) = read_tables(spark, data_dir, "parcels")
    measures = [name for name in PARCEL_MEASURES if name != VALUE_LABEL]
    return screening.screen_features(parcels_df, measures, VALUE_LABEL).drop(
        "mae_over_total"
    )


def parcel_correlations(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Compute the parcel measure correlation matrix over all records, handling nulls pairwise."""
    (parcels_df,) = read_tables(spark, data_dir, "parcels")
    return correlations.compute_pairwise_correlations(parcels_df, PARCEL_MEASURES)
