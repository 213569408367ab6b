"""Query plan tests for performance on large tables: scan pruning, join strategies and data skew."""

import re
from dataclasses import replace
from functools import partial

import pytest

from platmark.operators import (
    aliases,
    categories,
    cities,
    corrections,
    households,
    parcels,
)
from platmark.operators.joins import measured
from platmark.queries import market, sales
from platmark.queries.inputs import read_cities_and_tables
from platmark.runtime import configured
from tests.helpers import get_physical_plan, places, table
from tests.test_households import make_households_df

# Simulate production scale: no lookup can be broadcast, and a hot key exceeds the skew threshold.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_scanned_columns(plan):
    """Return the columns read by each scan in a physical plan."""
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def make_skewed_df(spark, table_name, **columns):
    """Build a 30,000-row input table; ``{key}`` in a column's SQL is 0 for a third of the rows."""
    key_expr = "if(id % 3 = 0, 0, id)"
    select_exprs = [
        f"{expr.format(key=key_expr)} AS {column}" for column, expr in columns.items()
    ]
    df = spark.range(30_000, numPartitions=8).selectExpr(*select_exprs)
    return table(spark, table_name).unionByName(df, allowMissingColumns=True)


def assert_skew_join_applied(spark, build_df):
    with configured(spark, SKEW_JOIN_CONF):
        result_df = build_df()
        result_df.collect()
        assert "skew=true" in get_physical_plan(result_df)


def test_filters_and_projections_are_pushed_down(spark, small_dir):
    plan = get_physical_plan(market.market_features(spark, small_dir))
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*)", plan))
    for predicate in (
        "In(standardizedlandusecode",
        "GreaterThanOrEqual(permitdate,2022-08-01)",
        "EqualTo(reportdate,2019-07-31)",
        "EqualTo(geolevel,City)",
    ):
        assert predicate in pushed_filters
    assert not {"parcel_id", "permit_id", "loaded_at"} & set().union(
        *get_scanned_columns(plan)
    )
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_sales_target_scans_sales_once(spark, small_dir):
    sales_cols, lookup_cols = get_scanned_columns(
        get_physical_plan(sales.sales_target(spark, small_dir))
    )
    assert sales_cols == ["status", "type", "closed_date", "city", "state"]
    assert lookup_cols == ["city", "state", "city_alt"]


def test_household_scans_stay_within_codegen_field_limit(spark, small_dir):
    matched = households.match_households(
        *read_cities_and_tables(spark, small_dir, "households")
    )
    scans = get_scanned_columns(get_physical_plan(categories.tally_answers(matched)))
    assert max(map(len, scans)) <= int(spark.conf.get("spark.sql.codegen.maxFields"))
    assert {category.source for category in matched.categories} <= set().union(*scans)
    assert (
        max(
            map(
                len,
                get_scanned_columns(
                    get_physical_plan(households.compute_household_means(matched))
                ),
            )
        )
        < 20
    )


@pytest.mark.parametrize(
    "count", [categories.tally_answers, households.household_totals]
)
def test_households_are_aggregated_before_joining_large_city_lookup(
    spark, small_dir, count
):
    cities_df, households_df = read_cities_and_tables(spark, small_dir, "households")
    large_lookup_df = measured(cities.get_city_join_keys(cities_df), max_bytes=0)
    plan = get_physical_plan(
        count(
            replace(
                households.match_households(cities_df, households_df),
                places=large_lookup_df,
            )
        )
    )
    nodes = re.findall(r"- (\w+)", plan.split("\n\n")[0])
    assert [node for node in nodes if node.endswith("Join")] == ["SortMergeJoin"]
    # Only the aggregated counts and the city lookup itself are shuffled.
    shuffle_inputs = [
        child for node, child in zip(nodes, nodes[1:]) if node == "Exchange"
    ]
    assert set(shuffle_inputs[:-1]) == {"HashAggregate"}


def test_households_join_large_city_lookup_without_sorting(spark, monkeypatch):
    monkeypatch.setattr(households, "measured", partial(measured, max_bytes=0))
    matched = households.match_households(
        places(spark, "Elm", "Oak"), make_households_df(spark, {}, {})
    )
    joined_df = matched.locate(matched.rows(matched.categories))
    assert sorted(row[:2] for row in joined_df.collect()) == [("1", 0), ("1", 1)]
    plan = get_physical_plan(joined_df)
    assert "ShuffledHashJoin Inner BuildRight" in plan and "Sort" not in plan


def test_sql_file_pushes_down_in_filters_and_scans_parcels_twice(spark, small_dir):
    result_df = market.sql_file_run(spark, small_dir)
    result_df.collect()
    plan = get_physical_plan(result_df)
    executed_scan_ids = re.findall(
        r"Scan parquet +\((\d+)\)", plan.split("== Initial Plan ==")[0]
    )
    scans = [
        re.search(rf"^\({scan_id}\) Scan.*?\n\n", plan, re.M | re.S)[0]
        for scan_id in executed_scan_ids
    ]
    parcel_scans = [scan for scan in scans if "stateorprovince" in scan]
    assert len(parcel_scans) == 2
    assert all(
        "In(stateorprovince" in scan and "In(standardizedlandusecode" in scan
        for scan in parcel_scans
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, join):
    assert join in get_physical_plan(
        spark.range(10).join(measured(spark.range(100), limit), "id")
    )


def test_apply_aliases_uses_skew_join_for_skewed_city(spark):
    sales_df = make_skewed_df(
        spark, "home_sales", sale_id="id", city="string({key})", state="'OR'"
    )
    aliases_df = table(
        spark, "city_aliases", {"city": "0", "state": "OR", "city_alt": "Elm"}
    )
    assert_skew_join_applied(spark, lambda: aliases.apply_aliases(sales_df, aliases_df))


def test_parcel_matching_uses_skew_join_for_skewed_city(spark):
    parcels_df = make_skewed_df(
        spark,
        "parcels",
        parcel_id="id",
        city="string({key})",
        stateorprovince="'OR'",
        standardizedlandusecode="'Single Family Residential'",
    )
    assert_skew_join_applied(
        spark,
        lambda: parcels.match_residential_parcels(places(spark, "0", "1"), parcels_df),
    )


def test_presence_lookup_uses_skew_join_for_skewed_name(spark):
    geo_df = make_skewed_df(
        spark,
        "geo",
        geoid="string(id)",
        geoname="string({key})",
        countyname="string({key})",
    ).fillna({"state": "OR", "geolevel": "City"})
    presence_df = table(spark, "presence", {"city": "0", "county": "0", "state": "OR"})
    assert_skew_join_applied(
        spark, lambda: cities.with_presence(cities.city_dimension(geo_df), presence_df)
    )


def test_merge_sales_uses_skew_join_for_skewed_sale_id(spark):
    export_df = make_skewed_df(spark, "home_sales", sale_id="{key}", city="string(id)")
    existing_df = corrections.export_to_sales_rows(export_df)
    updates_df = table(
        spark, dict(existing_df.dtypes), {"sale_id": 1}, {"sale_id": 2}, file_id=1
    )
    assert_skew_join_applied(
        spark, lambda: corrections.merge_sales(existing_df, updates_df)
    )
