"""Tests for sales cleaning, city alias resolution and aggregation on handwritten rows."""

from datetime import date

import pytest

from platmark import Rules, Sources
from platmark.operators import aliases, sales, training
from platmark.plans import features
from tests.helpers import assert_rows_equal, places, table

SALE_DEFAULTS = {
    "type": "Residential",
    "closed_date": "2020-01-01",
    "city": "Elm",
    "state": "OR",
}


@pytest.fixture
def lookup(spark):
    alias_pairs = [
        ("A", "B"),
        ("A", "B"),
        ("A", None),
        ("B", "Elm"),
        ("Self", "Self"),
        ("Torn", "Elm"),
        ("Torn", "Oak"),
        (" Pad", "Elm"),
        ("Bare", None),
        (None, "Elm"),
    ]
    rows = [{"city": city, "city_alt": alias} for city, alias in alias_pairs]
    return table(spark, "city_aliases", *rows, state="OR")


def make_sales_export_df(spark, column, *values):
    return table(
        spark, "home_sales", *({column: value} for value in values), **SALE_DEFAULTS
    )


@pytest.mark.parametrize(
    ("column", "kept", "dropped"),
    [
        ("status", ["cancelled", None], ["Cancelled"]),
        ("type", ["Non-Residential", "Regular Sale"], ["residential", None]),
        ("closed_date", ["1/1/2000"], ["1999-12-31 23:59:59", "TBD", None]),
    ],
)
def test_sales_are_validated_by_status_type_and_date(spark, column, kept, dropped):
    flagged_df = sales.flag_sales_validity(
        make_sales_export_df(spark, column, *kept, *dropped)
    )
    assert_rows_equal(
        flagged_df.where("valid").select(column), [(value,) for value in kept]
    )


def test_aliases_are_not_transitive_and_preserve_row_count(spark, lookup):
    sales_df = make_sales_export_df(
        spark, "city", "\tA\xa0", "a", "Self", "Torn", " Pad", None
    )
    expected = [
        ("A", "B", True),
        ("a", "a", False),
        ("Self", "Self", True),
        ("Torn", "Torn", False),
        ("Pad", "Pad", False),
        (None, None, False),
    ]
    assert_rows_equal(
        sales.valid_sales(sales_df, lookup).select("source_city", "city", "aliased"),
        expected,
    )


def test_min_sales_threshold_applies_after_aliasing(spark, lookup):
    sales_df = make_sales_export_df(
        spark, "city", *["Elm", "B"] * 3, *["Oak"] * 5, *[" ", None] * 6
    )
    assert_rows_equal(
        sales.sales_target(sales_df, lookup), [("Elm", "OR", 6), ("", "OR", 6)]
    )
    assert sales.sales_target(sales_df, lookup, Rules(min_sales=5)).count() == 3
    assert (
        sales.sales_target(sales_df, lookup, Rules(sales_from=date(2020, 1, 2))).count()
        == 0
    )


def test_check_aliases_flags_each_issue_type(spark, lookup):
    expected = [
        ("A", 3, "B", False, True, True),
        ("B", 1, "Elm", False, False, False),
        ("Self", 1, "Self", False, False, True),
        ("Torn", 2, None, True, False, False),
        (" Pad", 1, "Elm", False, False, False),
        ("Bare", 1, None, False, False, False),
    ]
    assert_rows_equal(
        aliases.check_aliases(lookup, places(spark, "Elm", "Elm")).drop("state"),
        expected,
    )


def test_cities_with_same_name_each_get_full_sales_count(spark, lookup):
    target_df = sales.sales_target(
        make_sales_export_df(spark, "city", *["Elm", "ELM"] * 6), lookup
    )
    matched_df = training.match_target(places(spark, "Elm", "Elm", None), target_df)
    unmatched_rows = [("3", None, "city_only"), (None, 6, "sales_only")]
    expected = [("1", 6, "both"), ("2", 6, "both"), *unmatched_rows]
    assert_rows_equal(matched_df.select("geoid", "sales", "outcome"), expected)


def test_unparseable_sales_and_alias_conflicts_are_stored_and_reported(
    spark, lookup, workspace
):
    rows = [
        {"sale_id": 1, "closed_date": "TBD", "city": " Elm"},
        {"sale_id": 2, "closed_date": "TBD", "status": "Cancelled"},
        {"sale_id": 3, "closed_date": None},
        {"sale_id": 4, "city": "B"},
    ]
    tables = {
        "home_sales": table(spark, "home_sales", *rows, **SALE_DEFAULTS),
        "city_aliases": lookup,
    }
    sources = Sources(spark, tables.__getitem__)
    features.run_sales_quality_checks(sources, workspace)
    features.store_sales_target(sources, workspace)

    quarantine_table = workspace["unreadable_sales"]
    assert_rows_equal(
        quarantine_table.read(), [(1, None, "Residential", "TBD", " Elm", "OR")]
    )
    assert quarantine_table.report == {
        "sales_from": "2000-01-01",
        "last_closed": "2020-01-01",
        "rows_read": 4,
        "kept_rows": 3,
        "missing_dates": 1,
        "bad_dates": 1,
        "valid_rows": 1,
    }
    assert_rows_equal(workspace["alias_conflicts"].read(), [("Torn", "OR", 2)])
    assert workspace["sales_target"].report == {"valid_sales": 1, "aliased_sales": 1}
