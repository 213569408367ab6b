"""Demand-side features for each city, derived from census data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from platmark.functions.numbers import complement_ratio, finite, growth_rate, whole
from platmark.operators.cities import is_study_city
from platmark.rules import DEFAULT_RULES, Rules

DEMOGRAPHIC_FEATURES = (
    "percavailableunits",
    "householdsize",
    "housingunits",
    "housingunits_occupied",
    "pop5yrproj",
    "popgrowth2010",
    "medfamincome",
)


def build_demographic_profile(
    cities: DataFrame, demographics: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Derive vacancy, growth, household size and income per city census row, keeping duplicates."""
    vacancy_rate = complement_ratio(col("housingunits_occupied"), col("housingunits"))
    city_census = demographics.where(is_study_city(rules)).join(
        cities.select("geoid"), "geoid"
    )
    return city_census.select(
        "geoid",
        vacancy_rate.alias("percavailableunits"),
        finite(col("householdsize")).alias("householdsize"),
        "housingunits",
        "housingunits_occupied",
        col("population_5yrprojected").alias("pop5yrproj"),
        growth_rate(col("population2010"), col("population")).alias("popgrowth2010"),
        whole(col("mfi")).alias("medfamincome"),
    )
