"""Build the city dimension and match records to cities by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, when

from platmark.functions.numbers import finite
from platmark.functions.text import recode, remove
from platmark.operators.joins import allow_skew_join
from platmark.rules import DEFAULT_RULES, Rules

CITY_COLUMNS = ("geoid", "city", "county", "state")
PRESENCE_FEATURES = ("builderfootprint", "homecity")
NAME_JOIN_KEY = ["name", "state"]


def city_dimension(geo: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per city-level place in the study's states, with a cleaned county name."""
    overrides = [
        when((lower("geoname") == name) & (col("state") == state), county)
        for (name, state), county in rules.county_overrides.items()
    ]
    return geo.where(is_study_city(rules)).select(
        "geoid",
        col("geoname").alias("city"),
        coalesce(*overrides, remove(col("countyname"), " County")).alias("county"),
        "state",
    )


def is_study_city(rules: Rules) -> Column:
    """Check whether a row's ``geolevel`` and ``state`` are in scope for the study."""
    return (col("geolevel") == rules.city_level) & col("state").isin(*rules.states)


def normalize_city_name(corrections: Mapping[str, str] | None = None) -> Column:
    """Build the ``name`` join key: lowercase ``city`` and apply corrections, without trimming."""
    return recode(lower("city"), corrections or {}).alias("name")


def get_city_join_keys(cities: DataFrame) -> DataFrame:
    """Return each city's geoid with its name and state join keys. Names may not be unique."""
    return cities.select("geoid", normalize_city_name(), "state")


def with_presence(
    cities: DataFrame, presence: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``builderfootprint`` and ``homecity``, deduplicating ``presence`` to avoid fan-out."""
    join_keys = ["city", "county", "state"]
    footprint = col("builderfootprint")
    deduped = presence.groupBy(*join_keys).agg(
        F.max(finite(footprint)).alias("builderfootprint")
    )
    is_home = lower("city").eqNullSafe(lower(lit(rules.home_city)))
    return cities.join(allow_skew_join(deduped), join_keys, "left").select(
        *cities.columns,
        coalesce(footprint, lit(0.0)).alias("builderfootprint"),
        is_home.cast("int").alias("homecity"),
    )


def find_unmatched_names(
    cities: DataFrame,
    parcels: DataFrame,
    households: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the city names in parcels and households that match no city, with record counts."""
    source_names = parcels.select(
        lit("parcels").alias("source"),
        normalize_city_name(rules.parcel_name_repairs),
        col("stateorprovince").alias("state"),
    ).unionByName(
        households.select(
            lit("households").alias("source"),
            normalize_city_name(rules.household_name_repairs),
            "state",
        )
    )
    return (
        source_names.where(col("name").isNotNull() & col("state").isin(*rules.states))
        .groupBy("source", *NAME_JOIN_KEY)
        .agg(count("*").alias("records"))
        .join(
            get_city_join_keys(cities).drop("geoid").distinct(),
            NAME_JOIN_KEY,
            "left_anti",
        )
        .select("source", col("name").alias("city"), "state", "records")
    )
