"""Test the business rules for city profiles on handcrafted rows."""

import math
from datetime import UTC, date, datetime

import numpy as np
from pyspark.sql import functions as F

from platmark import Rules, Sources
from platmark.operators import cities, demographics, market, parcels, permits, prices
from platmark.queries import market as queries
from platmark.rules import apply_acre_variant
from tests.helpers import assert_rows_equal, places, table

HOME = {
    "city": "ELM",
    "stateorprovince": "OR",
    "standardizedlandusecode": "Single Family Residential",
}
PERMIT_DEFAULTS = {
    "city_geoid": "1",
    "state": "WA",
    "permitdate": date(2023, 1, 1),
    "permitstatus": "Approved",
    "class": "Residential",
    "type": "Single Family Residence",
}
PAST, NOW = date(2019, 7, 31), date(2025, 7, 31)


def test_counties_are_cleaned_or_overridden(spark):
    geo_df = table(
        spark,
        "geo",
        {"geoid": "01", "geoname": "AMBRELOW"},
        {
            "geoid": "02",
            "geoname": "Ambrelow",
            "state": "WA",
            "countyname": "A County County",
        },
        {"geoid": "03", "countyname": "B county "},
        {"geoid": "04", "geolevel": "city"},
        {"geoid": "05", "state": None},
        state="OR",
        geolevel="City",
    )
    expected = [("01", "Brannock"), ("02", "A"), ("03", "B county ")]
    assert_rows_equal(cities.city_dimension(geo_df).select("geoid", "county"), expected)


def test_presence_uses_max_finite_footprint(spark):
    rows = [
        {"city": "Elm", "builderfootprint": value}
        for value in (0, 1, 1, math.nan, None)
    ]
    presence_df = table(
        spark, "presence", *rows, {"builderfootprint": 1}, state="OR", county="Ash"
    )
    cities_df = places(spark, "Elm", "OAK", None)
    flagged_df = cities.with_presence(cities_df, presence_df, Rules(home_city="Oak"))
    expected = [("1", 1.0, 0), ("2", 0.0, 1), ("3", 0.0, 0)]
    assert_rows_equal(flagged_df.select("geoid", *cities.PRESENCE_FEATURES), expected)


def test_parcels_are_filtered_by_two_character_zoning_prefix(spark):
    zonings = ["R-1 low", "A", "A (farm)", None, "r1", "C-1", "", "-"]
    parcels_df = table(
        spark, "parcels", *({"zoning": zoning} for zoning in zonings), **HOME
    )
    residential_df = parcels.match_residential_parcels(places(spark, "Elm"), parcels_df)
    assert_rows_equal(
        residential_df.select("zone"), [("R1",), ("A",), ("A ",), (None,)]
    )


def test_parcels_join_to_every_city_with_the_same_normalized_name(spark):
    rows = [{"city": "VAL D ORRIN"}, {"city": "ELM "}, {"stateorprovince": "or"}, {}]
    cities_df = places(spark, "Val d'Orrin", "Elm", "elm")
    profile_df = parcels.build_parcel_profile(
        cities_df, table(spark, "parcels", *rows, **HOME)
    )
    assert_rows_equal(
        profile_df.select("geoid", "totalreslots"), [("1", 1), ("2", 1), ("3", 1)]
    )


def test_parcel_profile_skips_missing_values(spark):
    parcels_df = table(
        spark,
        "parcels",
        {
            "taxamount": 1,
            "lotsizesquarefeet": 10_890,
            "assessedimprovementvalue": math.nan,
        },
        {"taxamount": 2, "lotsizesquarefeet": 10_891, "lotsizeacres": 0.5},
        {"taxamount": 3, "lotsizesquarefeet": -math.inf, "marketvalueimprovement": 1},
        {"taxamount": 10, "lotsizeacres": 1},
        {"taxamount": math.inf},
        {"standardizedlandusecode": "Under Construction", "lotsizeacres": 0},
        **HOME,
    )
    cities_df = places(spark, "Elm")
    expected = [("1", 0.2, 0.2, None, None, None, 2.5, 1, 5, 0.75, 1)]
    assert_rows_equal(parcels.build_parcel_profile(cities_df, parcels_df), expected)
    acre_profile_df = parcels.build_parcel_profile(
        cities_df, parcels_df, apply_acre_variant()
    )
    assert_rows_equal(acre_profile_df.select("totalreslots", "sublot"), [(6, 2)])


def test_approximate_medians_are_within_one_percent_rank_error(spark):
    sizes = {"A": 1, "B": 2, "C": 51, "D": 600, "E": 60_000}
    taxes = {
        city: np.random.default_rng(size).lognormal(size=size)
        for city, size in sizes.items()
    }
    rows = [{"city": city, "taxamount": tax} for city in taxes for tax in taxes[city]]
    parcels_df = table(spark, "parcels", *rows, **HOME).repartition(16)
    profile_df = parcels.build_parcel_profile(
        places(spark, *sizes), parcels_df, accuracy=queries.MEDIAN_ACCURACY
    )
    for row, values in zip(sorted(profile_df.collect()), taxes.values(), strict=True):
        assert max(np.mean(values < row.tax), np.mean(values > row.tax)) <= 0.51
        assert row.medlotsize is None


def test_approximation_affects_only_median_columns(spark, spoilt_dir):
    exact_df = queries.parcel_profile(spark, spoilt_dir)
    approx_df = queries.parcel_medians_approx(spark, spoilt_dir)
    non_median_cols = [
        "geoid",
        "percimprovedlot",
        "percsublot",
        "improvedlot",
        "totalreslots",
        "sublot",
    ]
    assert approx_df.dtypes == exact_df.dtypes
    assert_rows_equal(
        approx_df.select(non_median_cols), exact_df.select(non_median_cols)
    )


def test_permit_date_range_is_inclusive(spark):
    days = [
        date(2022, 7, 31),
        date(2022, 8, 1),
        date(2025, 8, 1),
        date(2025, 8, 2),
        None,
    ]
    rows = [{"permitdate": day, "builder": "Big"} for day in days] + [
        {"builder": "big"},
        {},
    ]
    builders_df = table(
        spark, "large_builders", {}, {}, {"builder": None}, builder="Big"
    )
    permits_df = table(spark, "permits", *rows, **PERMIT_DEFAULTS)
    assert_rows_equal(
        permits.permit_profile(places(spark, "Elm"), permits_df, builders_df),
        [("1", 0.5, 4, 2)],
    )
    expected = [("Big", 2, 1, 0.5, 1, True), ("big", 1, 1, 0.25, 2, False)]
    assert_rows_equal(
        permits.rank_builders(places(spark, "Elm"), permits_df, builders_df), expected
    )


def test_price_growth_requires_exact_report_dates(spark):
    reports = [
        ("one date", PAST, 1),
        ("one date", date(2025, 7, 30), 2),
        ("repeat", PAST, 2),
        ("repeat", PAST, 2),
        ("repeat", NOW, 3),
        ("conflict", PAST, 0),
        ("conflict", PAST, 4),
        ("conflict", NOW, math.nan),
        ("conflict", NOW, None),
    ]
    rows = [
        {"geoid_sk": f"geoId/{k}", "reportdate": d, "median_price": p}
        for k, d, p in reports
    ]
    prices_df = table(spark, "home_prices", *rows)
    conflicting_rows = [("conflict", 0.0, 0.0, None), ("conflict", None, 4.0, None)]
    assert_rows_equal(
        prices.compute_price_growth(prices_df),
        [("repeat", 0.5, 2.0, 3.0), *conflicting_rows],
    )
    assert_rows_equal(
        prices.find_price_conflicts(prices_df), [("conflict", PAST, 2, 2, 0.0, 4.0)]
    )


def test_deduplication_keeps_latest_load_even_if_price_is_null(spark):
    early, late = (datetime(2020, month, 1, tzinfo=UTC) for month in (1, 2))
    loads = [
        ("a", early, 9),
        ("a", late, None),
        ("b", late, None),
        ("b", late, 1),
        ("b", late, 2),
    ]
    rows = [
        {"geoid_sk": key, "loaded_at": loaded_at, "median_price": price}
        for key, loaded_at, price in loads
    ]
    reports_df = prices.clean_price_reports(
        table(spark, "home_prices", *rows, reportdate=PAST)
    )
    assert_rows_equal(
        prices.get_latest_prices(reports_df).select("median_price"), [(None,), (2.0,)]
    )


def test_demographic_profile_keeps_all_matching_census_rows(spark):
    census_df = table(
        spark,
        "demographics",
        {"housingunits": 0, "population2010": 0, "mfi": 2.5},
        {
            "housingunits": 4,
            "housingunits_occupied": 5,
            "population2010": 2,
            "population": 3,
        },
        {"state": "or"},
        {"geoid": "9"},
        geoid="1",
        geolevel="City",
        state="WA",
    )
    profile_df = demographics.build_demographic_profile(places(spark, "Elm"), census_df)
    derived_df = profile_df.select(
        "percavailableunits", "popgrowth2010", "medfamincome"
    )
    assert_rows_equal(derived_df, [(0.0, 0.0, 3), (-0.25, 0.5, None)])


def test_direct_summary_matches_summary_of_expanded_variants(spark, spoilt_dir):
    sources = Sources.from_folder(spark, spoilt_dir)
    direct_df = market.build_market_summary(
        market.build_city_supply(sources), sources
    ).cache()
    expected_df = market.summarize_market_features(
        market.market_features(sources)
    ).cache()
    assert expected_df.agg(F.max("complete_variants")).first()[0] > 1
    assert_rows_equal(direct_df.dropna(), expected_df.dropna())
    assert_rows_equal(
        direct_df.select("geoid", "variants"), expected_df.select("geoid", "variants")
    )
