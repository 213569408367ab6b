"""Test household cleaning, aggregation and encoding."""

import math

import pandas as pd
import pytest

from platmark import Rules
from platmark.functions.columns import to_long
from platmark.operators import categories, encoding, households
from platmark.queries.inputs import read_cities_and_tables
from platmark.sources.household_layout import CORE_ATTRIBUTES
from platmark.sources.schemas import household_schema
from tests.helpers import assert_rows_equal, places, table

REQUIRED_ATTRIBUTES = {
    attribute.source: "x" if attribute.type == "string" else 1
    for attribute in CORE_ATTRIBUTES
    if attribute.default is None
}


def make_households_df(spark, *rows):
    """Create test households in Elm with all required attributes set, unless a row overrides them."""
    rows_with_ids = [
        {"household_id": household_id, **row} for household_id, row in enumerate(rows)
    ]
    schema = household_schema(["gardening"])
    return table(
        spark, schema, *rows_with_ids, city="ELM", state="OR", **REQUIRED_ATTRIBUTES
    )


@pytest.fixture(scope="module")
def spoilt(spark, spoilt_dir):
    return households.match_households(
        *read_cities_and_tables(spark, spoilt_dir, "households")
    )


def test_records_fill_defaults_fix_typos_and_round_counts(spark):
    raw_df = make_households_df(
        spark,
        {"christianfamilies": "TRURE", "numberofadults": 2.5, "networth": math.nan},
        {"state": "or"},
    )
    records_df = households.household_records(
        places(spark, "Elm", "Oak"), raw_df
    ).select(
        "geoid",
        "dwellingtype",
        "christianfamilies",
        "soho",
        "estcreditrating",
        "gardening",
        "numadults",
        "networth",
        "investmentpropertiesowned",
    )
    cleaned_row = ("1", "Other", "TRUE", "NO", "UNKNOWN", "FALSE", 3, None, 0)
    assert_rows_equal(records_df, [cleaned_row, ("2", *[None] * 8)])


def test_rules_filter_cities_and_correct_names(spark):
    rules = Rules(household_geoids=("2",), household_name_repairs={"oke": "oak"})
    raw_df = make_households_df(spark, {}, {"city": "Oke"})
    records_df = households.household_records(
        places(spark, "Elm", "Oak"), raw_df, rules
    )
    assert_rows_equal(
        records_df.select("geoid", "household_id"), [("1", None), ("2", 1)]
    )


def test_explicit_and_imputed_defaults_are_counted_together(spark):
    rows = [{"gardening": value} for value in ("FALSE", None, "TRUE", "")]
    extra_rows = [
        {"gardening": "TRUE", "city": "Oak"},
        {"gardening": "gone", "homevalue": None},
    ]
    raw_df = make_households_df(spark, *rows, *extra_rows)
    matched = households.match_households(places(spark, "Elm", "Oak"), raw_df)
    shares_df = categories.compute_value_shares(
        categories.tally_answers(matched), matched.categories
    )
    elm_shares = [("1", "FALSE", 2, 0.5), ("1", "TRUE", 1, 0.25), ("1", "", 1, 0.25)]
    expected = [*elm_shares, ("2", "TRUE", 1, 1.0)]
    assert_rows_equal(
        shares_df.where("attribute = 'gardening'").drop("attribute"), expected
    )


def test_unobserved_default_value_produces_no_column(spark):
    raw_df = make_households_df(spark, {"gardening": "TRUE"})
    matched = households.match_households(places(spark, "Elm"), raw_df)
    profile = encoding.build_household_profile(matched).table.wide().first().asDict()
    assert {name: share for name, share in profile.items() if "gardening" in name} == {
        "gardening_TRUE": 1.0
    }


def test_one_hot_join_for_large_vocabulary_matches_default_path(spoilt):
    assert_rows_equal(encoding.one_hot(spoilt, max_levels=10), encoding.one_hot(spoilt))


def test_completeness_vocabulary_and_one_hot_match_known_values(spark):
    raw_df = make_households_df(
        spark, {"gardening": "TRUE"}, {}, {"networth": None}, {"city": "Nowhere"}
    )
    cities_df = places(spark, "Elm", "elm", "Oak")
    matched = households.match_households(cities_df, raw_df)
    expected_completeness = [("1", 3, 2, 1 / 3), ("2", 3, 2, 1 / 3), ("3", 0, 0, 0.0)]
    assert_rows_equal(
        households.compute_household_completeness(cities_df, matched),
        expected_completeness,
    )

    # Gardening has two levels and every other attribute has one, so later indices shift by one.
    attribute_names = [attribute.name for attribute in matched.categories]
    offset = attribute_names.index("gardening")
    num_attributes = len(attribute_names)
    gardening_df = (
        encoding.vocabulary(matched).where("attribute = 'gardening'").drop("attribute")
    )
    assert_rows_equal(
        gardening_df,
        [
            ("FALSE", "gardening_FALSE", offset, 2),
            ("TRUE", "gardening_TRUE", offset + 1, 2),
        ],
    )
    active_indices = [
        [i for i in range(num_attributes + 1) if i != inactive]
        for inactive in (offset, offset + 1)
    ]
    expected = [
        (geoid, household_id, active_indices[household_id])
        for geoid in "12"
        for household_id in (0, 1)
    ]
    assert_rows_equal(
        encoding.one_hot(matched).select("geoid", "household_id", "ones"), expected
    )
