"""Query inputs: source tables, newly built feature tables, or the outputs of a completed study."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from platmark.operators.cities import city_dimension
from platmark.plans.dataset import DEFAULT_MODEL_CONFIG, Dataset, ModelConfig
from platmark.plans.features import (
    ENRICHED,
    PARTLY_ENRICHED,
    build_enriched_table,
    build_training_table,
)
from platmark.plans.forest_study import FOREST_ATTRIBUTES
from platmark.rules import DEFAULT_RULES, Rules
from platmark.sources.store import Workspace
from platmark.sources.tables import Sources


@dataclass(frozen=True)
class QueryConfig:
    """Configuration options for a query.

    If ``study`` is the directory of a completed study, feature and model queries reuse its tables
    and train/test split instead of rebuilding them, and write their outputs to that directory.
    """

    rules: Rules = DEFAULT_RULES
    models: ModelConfig = DEFAULT_MODEL_CONFIG
    study: str | None = None


DEFAULT_QUERY_CONFIG = QueryConfig()


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and validate their schemas."""
    sources = Sources.from_folder(spark, data_dir)
    sources.check(*names)
    return [sources[name] for name in names]


def read_cities_and_tables(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    setup: QueryConfig = DEFAULT_QUERY_CONFIG,
) -> list[DataFrame]:
    """Return the city dimension, followed by the named tables."""
    geo_df, *tables = read_tables(spark, data_dir, "geo", *names)
    return [city_dimension(geo_df, setup.rules), *tables]


def built_workspace(
    spark: SparkSession,
    data_dir: str,
    setup: QueryConfig = DEFAULT_QUERY_CONFIG,
    enriched: bool = False,
    attributes: Collection[str] | None = None,
) -> Workspace:
    """Return a workspace containing the training table and, optionally, an enriched table."""
    if setup.study:
        return Workspace(spark, setup.study)
    sources = Sources.from_folder(spark, data_dir)
    workspace = Workspace.scratch(spark)
    if enriched:
        build_enriched_table(sources, workspace, setup.rules, attributes)
    else:
        build_training_table(sources, workspace, setup.rules)
    return workspace


def get_base_dataset(
    spark: SparkSession,
    data_dir: str,
    setup: QueryConfig = DEFAULT_QUERY_CONFIG,
    enriched: bool = False,
    attributes: Collection[str] | None = None,
) -> Dataset:
    """Return the training table from ``built_workspace`` with its train/test split."""
    workspace = built_workspace(spark, data_dir, setup, enriched, attributes)
    if setup.study:
        return Dataset.reopen(workspace, setup.models)
    return Dataset.load(workspace, setup.rules, setup.models)


def get_enriched_dataset(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> Dataset:
    """Return the enriched dataset, which shares the base dataset's train/test split."""
    return get_base_dataset(spark, data_dir, setup, enriched=True).enriched()


def get_model_datasets(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> tuple[Dataset, Dataset]:
    """Return the base dataset and an enriched one with at least the forest's share features."""
    required_attributes = (
        FOREST_ATTRIBUTES if setup.models.forest_features is None else None
    )
    base = get_base_dataset(
        spark, data_dir, setup, enriched=True, attributes=required_attributes
    )
    return base, base.enriched(
        ENRICHED if base.workspace[ENRICHED].latest() else PARTLY_ENRICHED
    )
