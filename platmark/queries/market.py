"""City-level market queries: parcels, permits, home prices and demographics."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platmark.operators import cities, demographics, market, parcels, permits, prices
from platmark.plans import feature_sql, upkeep
from platmark.queries.inputs import (
    DEFAULT_QUERY_CONFIG,
    QueryConfig,
    read_cities_and_tables,
    read_tables,
)
from platmark.rules import apply_acre_variant
from platmark.sources.store import Workspace
from platmark.sources.tables import Sources

# Rule overrides to run the study as of one year earlier, with a four-year price growth window.
PRIOR_YEAR_OVERRIDES = {
    "permits_from": date(2021, 8, 1),
    "permits_to": date(2024, 8, 1),
    "price_past": date(2020, 7, 31),
    "price_now": date(2024, 7, 31),
}

# Prices loaded before this cutoff form the initial load; the rest are upserted into it.
PRICE_HISTORY_END = datetime(2025, 1, 1, tzinfo=UTC)

# Limits the rank error of approximate medians to 0.1% of the parcel count.
MEDIAN_ACCURACY = 1_000


def city_dimension(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Build the city dimension with normalized county names."""
    tables = read_tables(spark, data_dir, "geo")
    return cities.city_dimension(*tables, setup.rules)


def city_presence_flags(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the builder presence and home city flags for each city."""
    tables = read_cities_and_tables(spark, data_dir, "presence", setup=setup)
    flagged_df = cities.with_presence(*tables, setup.rules)
    return flagged_df.select("geoid", *cities.PRESENCE_FEATURES)


def unmatched_city_names(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Find unmatched city names in parcels and households that may need a spelling correction."""
    tables = read_cities_and_tables(
        spark, data_dir, "parcels", "households", setup=setup
    )
    return cities.find_unmatched_names(*tables, setup.rules)


def residential_parcels(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return parcels with residential land use and zoning, matched to their city."""
    tables = read_cities_and_tables(spark, data_dir, "parcels", setup=setup)
    return parcels.match_residential_parcels(*tables, setup.rules)


def parcel_profile(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Aggregate residential parcels by city: median values, small lots and developed lots."""
    tables = read_cities_and_tables(spark, data_dir, "parcels", setup=setup)
    return parcels.build_parcel_profile(*tables, setup.rules)


def parcel_profile_acre_variant(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Build the parcel profile with a one-acre small-lot threshold and two extra land uses."""
    tables = read_cities_and_tables(spark, data_dir, "parcels", setup=setup)
    return parcels.build_parcel_profile(*tables, apply_acre_variant(setup.rules))


def parcel_medians_approx(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Build the parcel profile in a single pass using approximate medians."""
    tables = read_cities_and_tables(spark, data_dir, "parcels", setup=setup)
    return parcels.build_parcel_profile(*tables, setup.rules, accuracy=MEDIAN_ACCURACY)


def zoning_prefix_census(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Summarize zoning code prefixes on residential land to help maintain the allowlist."""
    tables = read_tables(spark, data_dir, "parcels")
    return parcels.summarize_zoning_codes(*tables, setup.rules)


def permit_profile(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Aggregate three years of new-home permits by city, including the large builders' share."""
    tables = read_cities_and_tables(
        spark, data_dir, "permits", "large_builders", setup=setup
    )
    return permits.permit_profile(*tables, setup.rules)


def builder_ranking(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Rank builders by new-home permit count to help maintain the large builder list."""
    tables = read_cities_and_tables(
        spark, data_dir, "permits", "large_builders", setup=setup
    )
    return permits.rank_builders(*tables, setup.rules)


def price_growth(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return each place's home price on the two study dates and the growth between them."""
    tables = read_tables(spark, data_dir, "home_prices")
    return prices.compute_price_growth(*tables, setup.rules)


def price_conflicts(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Find places and dates with conflicting values in the price feed."""
    return prices.find_price_conflicts(*read_tables(spark, data_dir, "home_prices"))


def price_revision_upsert(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Upsert recent loads into the price history and return the latest price per place and date."""
    (prices_df,) = read_tables(spark, data_dir, "home_prices")
    workspace = Workspace.scratch(spark)
    is_historical = col("loaded_at") < PRICE_HISTORY_END
    upkeep.upsert_prices(prices_df.where(is_historical), workspace)
    upkeep.upsert_prices(prices_df.where(~is_historical), workspace)
    return upkeep.load_current_prices(workspace)


def demographic_profile(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return vacancy, population growth, household size and income for each city."""
    tables = read_cities_and_tables(spark, data_dir, "demographics", setup=setup)
    return demographics.build_demographic_profile(*tables, setup.rules)


def market_features(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Build the 23 land, permit, price and census features for every city."""
    return market.market_features(Sources.from_folder(spark, data_dir), setup.rules)


def sql_file_run(
    spark: SparkSession, data_dir: str, setup: QueryConfig = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Build the feature table by running the SQL file with the prior year's dates."""
    rules = setup.rules.changed(PRIOR_YEAR_OVERRIDES)
    return feature_sql.run_city_features_sql(
        Sources.from_folder(spark, data_dir), rules
    )
