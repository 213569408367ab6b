"""Tests for small reports against manually computed results."""

from datetime import date

from platmark.operators import cities, parcels, permits, sales, training
from platmark.plans import features
from tests.helpers import assert_rows_equal, make_numeric_df, places, table


def test_zoning_codes_are_counted_by_prefix(spark):
    zoning_rows = [{"zoning": code} for code in ("R-1", "R1 low", "R-1", "C2", None)]
    office_row = {"zoning": "C2", "standardizedlandusecode": "Office"}
    defaults = {
        "stateorprovince": "OR",
        "standardizedlandusecode": "Single Family Residential",
    }
    summary_df = parcels.summarize_zoning_codes(
        table(spark, "parcels", *zoning_rows, office_row, **defaults)
    )
    assert_rows_equal(
        summary_df, [("OR", "R1", 3, 2, True, 0.75), ("OR", "C2", 1, 1, False, 0.25)]
    )


def test_only_unmatched_city_names_are_reported(spark):
    city_rows = [
        {"city": name} for name in ("ELM", "ELM ", "ELM ", "VAL D ORRIN", None)
    ]
    parcels_df = table(
        spark,
        "parcels",
        *city_rows,
        {"city": "X", "stateorprovince": "NV"},
        stateorprovince="OR"
    )
    households_df = table(
        spark, {"city": "string", "state": "string"}, *city_rows[3:], state="OR"
    )
    unmatched_df = cities.find_unmatched_names(
        places(spark, "Elm", "Val d'Orrin"), parcels_df, households_df
    )
    assert_rows_equal(
        unmatched_df,
        [("parcels", "elm ", "OR", 2), ("households", "val d orrin", "OR", 1)],
    )


def test_yearly_activity_includes_years_with_only_sales_or_only_permits(spark):
    cities_df = places(spark, "Elm")
    large_builders_df = table(spark, "large_builders", {"builder": "Big"})
    sale_rows = [
        {"closed_date": day} for day in ("2022-12-31", "1/1/2023", "2023-06-01")
    ]
    sales_df = table(
        spark, "home_sales", *sale_rows, type="Regular", city="Elm", state="OR"
    )
    permit_rows = [
        {"permitdate": date(year, 5, 1), "builder": builder, "class": "Residential"}
        for year, builder in [(2023, "Big"), (2023, "Small"), (2024, "Small")]
    ]
    defaults = {"permitstatus": "Approved", "type": "Single Family Residence"}
    permits_df = table(
        spark, "permits", *permit_rows, city_geoid="1", state="OR", **defaults
    )
    counts_df = sales.count_sales_by_city(
        sales_df, table(spark, "city_aliases"), yearly=True
    )
    activity_df = training.build_yearly_activity(
        cities_df,
        counts_df,
        permits.build_yearly_permit_profile(cities_df, permits_df, large_builders_df),
    )
    expected = [
        ("1", 2022, 1, 0, 0, 0.0),
        ("1", 2023, 2, 2, 1, 0.5),
        ("1", 2024, 0, 1, 0, 0.0),
    ]
    assert_rows_equal(activity_df, expected)


def test_performer_label_threshold_is_twenty_sales(spark):
    labeled_df = sales.with_performer_label(
        make_numeric_df(spark, sales=[19, 20])
    ).drop("geoid")
    assert_rows_equal(labeled_df, [(19.0, 0), (20.0, 1)])


def test_training_table_preview_and_row_count_audit(spark, workspace):
    df = make_numeric_df(spark, sales=range(60)).orderBy("sales", ascending=False)
    workspace["training_table"].replace(
        df, {"merged_rows": 160, "complete_rows": 80, "cities": 60}
    )
    assert [row.sales for row in features.preview_features(workspace).collect()] == [
        *range(50)
    ]
    expected = [
        ("drop_incomplete", 160, 80, 0.5),
        ("dedupe", 80, 60, 0.25),
        ("split", 60, 51, 0.15),
    ]
    assert_rows_equal(features.audit_row_counts(workspace), expected)
