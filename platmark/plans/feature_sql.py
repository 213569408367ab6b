"""Build the city feature table from the bundled SQL file or an analyst's custom version."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platmark.operators.parcels import nullify_non_finite_measures
from platmark.rules import DEFAULT_RULES, Rules
from platmark.sources.sql_file import run_sql_file
from platmark.sources.tables import MARKET_TABLES, Sources

CITY_FEATURES_SQL = Path(__file__).with_name("city_features.sql")


def run_city_features_sql(
    sources: Sources, rules: Rules = DEFAULT_RULES, path: str | Path = CITY_FEATURES_SQL
) -> DataFrame:
    """Validate the market tables and run the SQL file on them, with ``rules`` as parameters."""
    sources.check(*MARKET_TABLES)
    parameters = {
        "states": rules.states,
        "city_level": rules.city_level,
        "county_overrides": {
            ", ".join(city): county for city, county in rules.county_overrides.items()
        },
        "land_uses": rules.land_uses,
        "zones": rules.zones,
        "name_repairs": rules.parcel_name_repairs,
        "permits_from": rules.permits_from,
        "permits_to": rules.permits_to,
        "permit_status": rules.permit_status,
        "permit_class": rules.permit_class,
        "permit_type": rules.permit_type,
        "price_past": rules.price_past,
        "price_now": rules.price_now,
    }
    tables = {name: sources[name] for name in MARKET_TABLES}
    is_small_lot = expr(rules.small_lot)
    tables["parcels"] = nullify_non_finite_measures(tables["parcels"]).withColumn(
        "small_lot", is_small_lot
    )
    return run_sql_file(sources.spark, path, parameters, tables)
