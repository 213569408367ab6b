"""Land supply features derived from residential lots in assessor records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    percentile_approx,
    substring,
)

from platmark.functions.numbers import finite
from platmark.functions.text import remove
from platmark.operators.cities import (
    NAME_JOIN_KEY,
    get_city_join_keys,
    normalize_city_name,
)
from platmark.operators.joins import allow_skew_join
from platmark.operators.medians import aggregate_with_medians
from platmark.rules import DEFAULT_RULES, Rules
from platmark.sources.schemas import PARCEL_MEASURES

PARCEL_FEATURES = (
    "percimprovedlot",
    "percsublot",
    "assessedlandvalue",
    "marketlandvalue",
    "totalmarketvalue",
    "tax",
    "improvedlot",
    "totalreslots",
    "medlotsize",
    "sublot",
)

# Maps each median feature to its source column.
_MEDIAN_SOURCE_COLUMNS = {
    "assessedlandvalue": "assessedlandvalue",
    "marketlandvalue": "marketvalueland",
    "totalmarketvalue": "totalmarketvalue",
    "tax": "taxamount",
    "medlotsize": "lotsizeacres",
}


def match_residential_parcels(
    cities: DataFrame, parcels: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join residential lots to cities on name and state, returning one row per match."""
    lots = _filter_residential_lots(parcels, rules).join(
        get_city_join_keys(cities), NAME_JOIN_KEY
    )
    return lots.select("parcel_id", "geoid", "standardizedlandusecode", "zone")


def build_parcel_profile(
    cities: DataFrame,
    parcels: DataFrame,
    rules: Rules = DEFAULT_RULES,
    accuracy: int | None = None,
) -> DataFrame:
    """Compute median lot values and the count and share of small and improved lots per city.

    Medians are exact unless ``accuracy`` is set, in which case they are approximated in one pass
    with a relative rank error of ``1 / accuracy``. Lots are aggregated by city name before the
    join to ``cities``, so even the largest city contributes only one row to that join.
    """
    lots = _filter_residential_lots(parcels, rules).select(
        *NAME_JOIN_KEY,
        *(
            col(measure).alias(feature)
            for feature, measure in _MEDIAN_SOURCE_COLUMNS.items()
        ),
        (greatest("assessedimprovementvalue", "marketvalueimprovement") > 0).alias(
            "improved"
        ),
        expr(rules.small_lot).alias("small"),
    )
    count_aggs = [
        count("*").alias("totalreslots"),
        count_if("improved").alias("improvedlot"),
        count_if("small").alias("sublot"),
    ]
    if accuracy is None:
        lot_stats = aggregate_with_medians(
            lots, NAME_JOIN_KEY, list(_MEDIAN_SOURCE_COLUMNS), count_aggs
        )
    else:
        approx_medians = [
            percentile_approx(name, 0.5, accuracy).alias(name)
            for name in _MEDIAN_SOURCE_COLUMNS
        ]
        lot_stats = lots.groupBy(*NAME_JOIN_KEY).agg(*count_aggs, *approx_medians)
    shares = {
        "percimprovedlot": col("improvedlot") / col("totalreslots"),
        "percsublot": col("sublot") / col("totalreslots"),
    }
    profile = (
        allow_skew_join(lot_stats)
        .withColumns(shares)
        .join(get_city_join_keys(cities), NAME_JOIN_KEY)
    )
    return profile.select("geoid", *PARCEL_FEATURES)


def summarize_zoning_codes(
    parcels: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize zoning prefix frequency on residential land per state and flag accepted codes."""
    zone_counts = (
        _filter_residential_land(parcels.where(col("zoning").isNotNull()), rules)
        .groupBy("state", "zone")
        .agg(count("*").alias("lots"), count_distinct("zoning").alias("spellings"))
    )
    # Window partitions stay small: one row per two-character code rather than one per lot.
    return zone_counts.withColumns(
        {
            "accepted": col("zone").isin(*rules.zones),
            "share": expr("lots / sum(lots) OVER (PARTITION BY state)"),
        }
    )


def nullify_non_finite_measures(parcels: DataFrame) -> DataFrame:
    """Replace NaN and infinite parcel measures with null."""
    return parcels.withColumns({name: finite(col(name)) for name in PARCEL_MEASURES})


def _filter_residential_land(parcels: DataFrame, rules: Rules) -> DataFrame:
    # Local zoning codes have free-text suffixes; only the prefix is comparable across counties.
    zone = substring(remove(col("zoning"), "-"), 1, 2)
    return parcels.where(
        col("stateorprovince").isin(*rules.states)
        & col("standardizedlandusecode").isin(*rules.land_uses)
    ).withColumns({"state": col("stateorprovince"), "zone": zone})


def _filter_residential_lots(parcels: DataFrame, rules: Rules) -> DataFrame:
    is_zoning_allowed = col("zoning").isNull() | col("zone").isin(*rules.zones)
    lots = _filter_residential_land(parcels, rules).where(
        is_zoning_allowed & col("city").isNotNull()
    )
    return nullify_non_finite_measures(lots).withColumn(
        "name", normalize_city_name(rules.parcel_name_repairs)
    )
