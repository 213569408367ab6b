"""The city feature table: every city with its land, permit, price and census profiles.

Conflicting prices and repeated census rows give a city several variants of its row.
``market_features`` lists them all. A market summary keeps one row per city, the preferred complete
variant, with ``variants`` and ``complete_variants`` counting the rows that it stands for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, struct, when

from platmark.functions.columns import all_not_null
from platmark.operators.cities import CITY_COLUMNS, city_dimension
from platmark.operators.demographics import (
    DEMOGRAPHIC_FEATURES,
    build_demographic_profile,
)
from platmark.operators.parcels import PARCEL_FEATURES, build_parcel_profile
from platmark.operators.permits import PERMIT_FEATURES, permit_profile
from platmark.operators.prices import (
    PRICE_FEATURES,
    compute_lowest_price_growth,
    compute_price_growth,
)
from platmark.rules import DEFAULT_RULES, Rules
from platmark.runtime import run_concurrently
from platmark.sources.tables import MARKET_TABLES, Sources

MARKET_FEATURES = (
    *PARCEL_FEATURES,
    *PERMIT_FEATURES,
    *PRICE_FEATURES,
    *DEMOGRAPHIC_FEATURES,
)

# Of a city's complete variants, the smallest in this order is preferred.
DEDUP_ORDER = (
    "pricepast",
    "pricenow",
    "medfamincome",
    "popgrowth2010",
    "householdsize",
    "housingunits",
    "housingunits_occupied",
    "pop5yrproj",
)

_VARIANT_COUNT_COLUMNS = ("variants", "complete_variants")


def build_city_supply(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per city with its land and permit profiles: all that needs the large tables."""
    cities = city_dimension(sources["geo"], rules)
    lots, permits = run_concurrently(
        sources.spark,
        lambda: build_parcel_profile(cities, sources["parcels"], rules),
        lambda: permit_profile(
            cities, sources["permits"], sources["large_builders"], rules
        ),
    )
    return cities.join(lots, "geoid", "left").join(permits, "geoid", "left")


def market_features(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every variant of every city. A profile that lacks the city leaves its columns null."""
    sources.check(*MARKET_TABLES)
    return (
        build_city_supply(sources, rules)
        .join(compute_price_growth(sources["home_prices"], rules), "geoid", "left")
        .join(_build_census_profile(sources, rules), "geoid", "left")
    )


def summarize_market_features(features: DataFrame) -> DataFrame:
    """The market summary of stored ``market_features`` rows."""
    return _deduplicate_variants(
        _fill_missing_permits(features), CITY_COLUMNS, MARKET_FEATURES
    )


def build_market_summary(
    supply: DataFrame,
    sources: Sources,
    rules: Rules = DEFAULT_RULES,
    features: Sequence[str] = MARKET_FEATURES,
) -> DataFrame:
    """The market summary of ``city_supply`` rows, where only ``features`` have to be complete.

    Prices and census rows are each reduced to their preferred row first, so their combinations
    are counted but never formed.
    """
    prices = compute_lowest_price_growth(sources["home_prices"], rules)
    needed = [name for name in DEMOGRAPHIC_FEATURES if name in features]
    combined = (
        _fill_missing_permits(supply)
        .join(
            prices.withColumnsRenamed(
                {n: f"price_{n}" for n in _VARIANT_COUNT_COLUMNS}
            ),
            "geoid",
            "left",
        )
        .join(
            _deduplicate_variants(
                _build_census_profile(sources, rules), ["geoid"], needed
            ),
            "geoid",
            "left",
        )
    )
    counts = [
        f"coalesce(price_{name}, 1) * coalesce({name}, 1) AS {name}"
        for name in _VARIANT_COUNT_COLUMNS
    ]
    return combined.selectExpr(*CITY_COLUMNS, *features, *counts)


def _build_census_profile(sources: Sources, rules: Rules) -> DataFrame:
    cities = city_dimension(sources["geo"], rules)
    return build_demographic_profile(cities, sources["demographics"], rules)


def _fill_missing_permits(rows: DataFrame) -> DataFrame:
    """A city that the permit feed never mentions had no permits; it is not incomplete."""
    return rows.fillna(0, subset=PERMIT_FEATURES)


def _deduplicate_variants(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    order = dict.fromkeys(
        name for name in (*DEDUP_ORDER, *features) if name in features
    )
    complete = all_not_null(features)
    chosen = rows.groupBy(*keys).agg(
        F.min(when(complete, struct(*order))).alias("chosen"),
        count("*").alias("variants"),
        count_if(complete).alias("complete_variants"),
    )
    return chosen.select(
        *keys, *(f"chosen.{name}" for name in features), *_VARIANT_COUNT_COLUMNS
    )
