"""Queries that ingest, clean, aggregate and upsert the builder's sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platmark.operators import aliases, permits, sales, training
from platmark.plans import features, upkeep
from platmark.queries.inputs import (
    DEFAULT_QUERY_CONFIG,
    QueryConfig,
    read_cities_and_tables,
    read_tables,
)
from platmark.runtime import materialize
from platmark.sources import deliveries
from platmark.sources.store import Workspace
from platmark.sources.tables import Sources


def valid_sales(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return valid sales with city aliases resolved; quarantine bad dates and alias conflicts."""
    sources = Sources.from_folder(spark, data_dir)
    features.run_sales_quality_checks(sources, Workspace.scratch(spark), setup.rules)
    return sales.valid_sales(
        sources["home_sales"], sources["city_aliases"], setup.rules
    )


def sales_target(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Count valid sales per city after alias resolution, keeping cities that meet ``min_sales``."""
    tables = read_tables(spark, data_dir, "home_sales", "city_aliases")
    return sales.sales_target(*tables, setup.rules)


def sales_coverage(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Report sales coverage, including how many records pass validation or match an alias."""
    tables = read_tables(spark, data_dir, "home_sales", "city_aliases")
    return sales.sales_coverage(*tables, setup.rules)


def performer_labels(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Label each modelled city by whether it is a high-performing market."""
    return sales.with_performer_label(sales_target(spark, data_dir, setup), setup.rules)


def alias_lookup_check(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Report duplicate, conflicting, chained and dangling aliases, and store the usable ones."""
    cities_df, aliases_df = read_cities_and_tables(
        spark, data_dir, "city_aliases", setup=setup
    )
    Workspace.scratch(spark)["usable_aliases"].replace(
        aliases.get_usable_aliases(aliases_df)
    )
    return aliases.check_aliases(aliases_df, cities_df)


def target_feature_match(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Report labelled cities, unlabelled cities and sales labels with no matching city."""
    cities_df, sales_df, aliases_df = read_cities_and_tables(
        spark, data_dir, "home_sales", "city_aliases", setup=setup
    )
    target_df = materialize(sales.sales_target(sales_df, aliases_df, setup.rules))
    return training.match_target(cities_df, target_df)


def yearly_city_activity(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Compare the builder's sales with all new-home permits by city and year to show trends."""
    cities_df, sales_df, aliases_df, permits_df, large_builders_df = (
        read_cities_and_tables(
            spark,
            data_dir,
            "home_sales",
            "city_aliases",
            "permits",
            "large_builders",
            setup=setup,
        )
    )
    return training.build_yearly_activity(
        cities_df,
        sales.count_sales_by_city(sales_df, aliases_df, setup.rules, yearly=True),
        permits.build_yearly_permit_profile(
            cities_df, permits_df, large_builders_df, setup.rules
        ),
    )


def sales_file_ingest(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Ingest CSV deliveries, quarantine malformed records and return the stored valid records."""
    (files_df,) = read_tables(spark, data_dir, "sale_files")
    return upkeep.ingest_deliveries(files_df, Workspace.scratch(spark)).drop(
        "delivered_at"
    )


def sales_file_audit(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Count valid and rejected records per delivery; flag invalid encoding and duplicate files."""
    return deliveries.audit_deliveries(*read_tables(spark, data_dir, "sale_files"))


def sales_upsert(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Upsert delivered sales and corrections into the stored sales table and return the result."""
    sales_df, files_df = read_tables(spark, data_dir, "home_sales", "sale_files")
    workspace = Workspace.scratch(spark)
    upkeep.initialize_sales_table(sales_df, workspace)
    upkeep.merge_deliveries(files_df, workspace)
    return upkeep.load_current_sales(workspace)


def sales_target_refresh(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Refresh the stored target from the deliveries and return the cities whose label changed."""
    sales_df, files_df, aliases_df = read_tables(
        spark, data_dir, "home_sales", "sale_files", "city_aliases"
    )
    workspace = Workspace.scratch(spark)
    upkeep.initialize_sales_table(sales_df, workspace)
    upkeep.initialize_sales_target(aliases_df, workspace, setup.rules)
    upkeep.merge_deliveries(files_df, workspace)
    return upkeep.refresh_sales_target(aliases_df, workspace, setup.rules)
