"""Queries for training tables, train/test splits and end-to-end study runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platmark.functions.columns import to_long
from platmark.operators.splits import assign_stable_split
from platmark.plans import (
    comparison,
    features,
    forest_study,
    linear_study,
    scenarios,
    scoring,
    study,
)
from platmark.plans.dataset import Dataset
from platmark.queries.inputs import (
    DEFAULT_QUERY_CONFIG,
    QueryConfig,
    get_base_dataset,
    built_workspace,
    get_model_datasets,
    read_tables,
)
from platmark.runtime import scratch_path, run_concurrently
from platmark.sources.store import Workspace
from platmark.sources.tables import STUDY_TABLES, Sources


def training_table(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the stored training table: one complete numeric row per city with its sales label."""
    return features.load_features(built_workspace(spark, data_dir, setup))


def training_preview(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the first 50 cities in the stored training table."""
    return features.preview_features(built_workspace(spark, data_dir, setup))


def training_row_audit(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Count the rows removed by missing-value filtering, deduplication and the test holdout."""
    return features.audit_row_counts(
        built_workspace(spark, data_dir, setup), setup.rules
    )


def enriched_table(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the stored training table enriched with household means and shares, in long format."""
    if setup.study:
        return features.load_feature_table(
            Workspace(spark, setup.study), features.ENRICHED
        ).cells()
    sources = Sources.from_folder(spark, data_dir)
    workspace = Workspace.scratch(spark)
    sources.check(*STUDY_TABLES)
    run_concurrently(
        spark,
        lambda: features.store_household_records(sources, workspace, setup.rules),
        lambda: features.build_training_table(sources, workspace, setup.rules),
    )
    return features.store_enriched_table(workspace).cells()


def feature_store_reload(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Export both feature tables to CSV twice, then reload and return them in long format."""
    workspace = built_workspace(spark, data_dir, setup, enriched=True)
    export_workspace = Workspace.scratch(spark)

    def round_trip(store_name: str, enriched: bool) -> DataFrame:
        for _ in range(2):
            features.export_features(workspace, export_workspace, enriched)
        long_df = to_long(features.load_features(export_workspace, enriched))
        return long_df.select(lit(store_name).alias("store"), "*")

    base_df, enriched_df = run_concurrently(
        spark, partial(round_trip, "base", False), partial(round_trip, "enriched", True)
    )
    return base_df.union(enriched_df)


def train_test_split(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return each modelled city's assignment in the reproducible 85/15 split used by all models."""
    dataset = get_base_dataset(spark, data_dir, setup)
    return dataset.split.mark(dataset.table.select("geoid"))


def parcel_stable_split(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Assign each parcel to a train/test split that remains stable as the table grows."""
    (parcels_df,) = read_tables(spark, data_dir, "parcels")
    split_col = assign_stable_split("parcel_id", setup.rules)
    return parcels_df.select("parcel_id").distinct().withColumn("split", split_col)


def compare_models(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Compare test set metrics for the linear model and the random forest."""
    return comparison.compare_models(
        get_base_dataset(spark, data_dir, setup, enriched=True)
    )


def exam_optimism(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Measure how much refitting on the test set (data leakage) inflates each model's scores."""
    return comparison.exam_optimism(
        get_base_dataset(spark, data_dir, setup, enriched=True)
    )


def market_study_run(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Run the study up to the training table, then resume it and return the model metrics."""
    sources = Sources.from_folder(spark, data_dir)
    output_dir = scratch_path(spark)
    study.run_study(
        sources, output_dir, setup.rules, setup.models, stop_after="training_table"
    )
    return study.run_study(sources, output_dir, setup.rules, setup.models)


def stored_study_comparison(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Run feature selection for both models, then compare them using only the stored study."""
    dataset = get_base_dataset(spark, data_dir, setup, enriched=True)
    run_concurrently(
        spark,
        dataset.store_split,
        lambda: linear_study.select_features(dataset),
        lambda: forest_study.select_features(dataset.enriched()),
    )
    return comparison.compare_feature_selections(
        Dataset.reopen(dataset.workspace, setup.models)
    )


def study_scenarios(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the linear model's coefficients, test metrics and new markets per default scenario."""
    default_scenarios = scenarios.read_scenarios(
        scenarios.DEFAULT_SCENARIOS_PATH, setup.rules
    )
    sources = Sources.from_folder(spark, data_dir)
    return scenarios.run_scenarios(
        sources, scratch_path(spark), default_scenarios, setup.models
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Save and reload both models, then score every city with complete features."""
    base, enriched = get_model_datasets(spark, data_dir, setup)
    scoring.save_models(base, enriched)
    return scoring.score_cities(
        Sources.from_folder(spark, data_dir), base.workspace, setup.rules
    )
