"""Tests for schema enforcement, CSV readers and SQL file execution."""

import gzip
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from platmark import Rules, Sources
from platmark.operators.market import market_features
from platmark.plans.feature_sql import run_city_features_sql
from platmark.runtime import cached, configured, create_local_dataframe
from platmark.sources import csv_files
from platmark.sources.household_layout import resolve_attributes
from platmark.sources.schemas import SCHEMAS, SchemaError, enforce_schema
from platmark.sources.sql_file import run_sql_file
from tests.helpers import assert_rows_equal, table


@pytest.fixture
def file(tmp_path):
    def write_file(content: bytes) -> str:
        path = tmp_path / f"{len(list(tmp_path.iterdir()))}.txt"
        path.write_bytes(content)
        return str(path)

    return write_file


def test_enforce_schema_reports_all_mismatches(spark):
    geo_df = table(spark, "geo").drop("state").withColumn("geoid", lit(420020))
    with pytest.raises(
        SchemaError, match="geo: geoid is int, not string; state is missing"
    ):
        enforce_schema("geo", geo_df)


def test_enforce_schema_normalizes_warehouse_column_names_and_types(spark):
    schema = "NOTE string, CITY string, County string, state string, builderfootprint decimal(2, 1)"
    df = enforce_schema(
        "presence",
        create_local_dataframe(spark, [("x", "Elm", "Ash", "OR", Decimal(1))], schema),
    )
    assert df.dtypes == list(SCHEMAS["presence"].items())
    assert_rows_equal(df, [("OR", "Ash", "Elm", 1.0)])


def test_household_interest_columns_must_be_strings(spark, small_dir):
    households_df = Sources.from_folder(spark, small_dir)["households"]
    assert len(households_df.columns) == 3 + 218
    with pytest.raises(SchemaError, match="soho is missing; gardening is boolean"):
        enforce_schema(
            "households", households_df.drop("soho").withColumn("gardening", lit(True))
        )


def test_tables_resolve_by_unqualified_and_qualified_name(spark, file):
    spark.sql("CREATE SCHEMA market")
    table(spark, "large_builders", {"builder": "Big"}).write.saveAsTable(
        "market.large_builders"
    )
    table(spark, "large_builders", {"builder": "View"}).createOrReplaceTempView(
        "large_builders"
    )
    assert_rows_equal(
        Sources.from_catalog(spark, "spark_catalog.market")["large_builders"],
        [("Big",)],
    )
    assert_rows_equal(Sources.from_catalog(spark)["large_builders"], [("View",)])

    statement = (
        b"SELECT * FROM large_builders UNION ALL SELECT * FROM IDENTIFIER(:more)"
    )
    union_df = run_sql_file(
        spark, file(statement), tables={"more": "market.large_builders"}
    )
    assert_rows_equal(union_df, [("Big",), ("View",)])


def test_sql_file_binds_parameters_and_lowercases_column_names(spark, file):
    statement = b"-- a comment; :unused\nWITH A AS (SELECT :Day AS `The Day`, :t AS Text) FROM A;\n"
    result_df = run_sql_file(
        spark, file(statement), {"Day": date(2020, 1, 2), "t": "'; DROP"}
    )
    assert result_df.columns == ["the day", "text"]
    assert_rows_equal(result_df, [(date(2020, 1, 2), "'; DROP")])


def test_sql_file_expands_list_parameters_for_in_clauses(spark, file):
    sql_path = file(
        b"SELECT id, size(:some) FROM range(5) WHERE id in (:some) OR id IN (:none)"
    )
    assert_rows_equal(
        run_sql_file(spark, sql_path, {"some": [1, 3], "none": ()}), [(1, 2), (3, 2)]
    )


def test_sql_file_drops_temp_views_and_keeps_input_cached(spark, file):
    tables_before = spark.catalog.listTables()
    sql_path = file(b"SELECT sum(id) FROM IDENTIFIER(:t)")
    with cached(spark.range(3)) as cached_df:
        result_df = run_sql_file(spark, sql_path, tables={"t": cached_df})
        assert cached_df.storageLevel.useMemory
    assert spark.catalog.listTables() == tables_before
    assert_rows_equal(result_df, [(3,)])


def test_sql_file_matches_operators_with_custom_rules(spark, spoilt_dir):
    rules = Rules(
        states=("OR", "NV"),
        county_overrides={},
        parcel_name_repairs={},
        zones=("R1", "A"),
        permit_status="Pending",
        price_past=date(2021, 1, 31),
        small_lot="lotsizeacres < 1",
    )
    sources = Sources.from_folder(spark, spoilt_dir)
    assert_rows_equal(
        run_city_features_sql(sources, rules), market_features(sources, rules)
    )


def test_presence_columns_are_read_by_position(spark, file):
    content = (
        'a,a,,d\r\nOR, Ash ,"Peña, ""Old""\nTown",1\r\n,"",#1,NaN\r\n,,,\r\n'.encode()
    )
    expected = [
        ("OR", " Ash ", 'Peña, "Old"\nTown', 1.0),
        (None, None, "#1", None),
        (None,) * 4,
    ]
    assert_rows_equal(csv_files.read_presence(spark, file(content)), expected)


@pytest.mark.parametrize("content", [b"", b"a,b,c\nOR,Ash,Elm\n", b"a,b,c,d,e\n"])
def test_presence_requires_four_columns(spark, file, content):
    with pytest.raises(SchemaError, match="expected 4 columns"):
        csv_files.read_presence(spark, file(content))


def test_presence_requires_numeric_footprint(spark, file):
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        csv_files.read_presence(spark, file(b"a,b,c,d\nOR,Ash,Elm,yes\n")).collect()


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path, file):
    lookup_dir = tmp_path / "lookups 1%"
    lookup_dir.mkdir()
    (lookup_dir / "a [1].csv").write_bytes(b"city,state,city_alt\nElm,OR,Oak\n")
    (lookup_dir / "b.csv.gz").write_bytes(
        gzip.compress(b"state,City,city_alt\nWA,Ash,Fir\n")
    )
    (lookup_dir / "empty.csv").touch()
    expected = [("Elm", "OR", "Oak"), ("Ash", "WA", "Fir")]
    assert_rows_equal(csv_files.read_aliases(spark, str(lookup_dir)), expected)

    first_path = file(b"geoid,x_a,x_A\n01,1,2\n")
    second_path = file(b"x_A,x_a,geoid\n4,3,02\n")
    assert_rows_equal(
        csv_files.read_feature_csv(spark, [first_path, second_path]),
        [("01", 1, 2), ("02", 3, 4)],
    )
    with pytest.raises(SchemaError, match="only some files have"):
        csv_files.read_feature_csv(spark, [first_path, file(b"geoid,x_a\n03,1\n")])


@pytest.mark.parametrize(
    ("city", "split"), [(b'"Elm, ""Old"""', True), (b'"Elm\nEnd"', False)]
)
def test_sales_export_is_splittable_unless_multiline(spark, file, city, split):
    export_path = file(
        b"Status,Type,Closed Date,City,State\n" + b"s,t,,%s,OR\n" % city * 1_000
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        sales_df = csv_files.read_sales_export(spark, export_path)
        partition_counts = sales_df.groupBy(spark_partition_id()).count().collect()
    assert (len(partition_counts) > 1) == split and sum(
        count for _, count in partition_counts
    ) == 1_000


def test_alias_csv_requires_all_columns(spark, file):
    aliases_df = csv_files.read_aliases(
        spark, file(b"city,state,city_alt\r\nElm,OR,\r\nA,ID,B\r\n")
    )
    assert_rows_equal(aliases_df, [("Elm", "OR", None), ("A", "ID", "B")])
    with pytest.raises(SchemaError, match="city_alt missing"):
        csv_files.read_aliases(spark, file(b"city,state\n"))


def test_feature_csv_preserves_keys_and_column_names(spark, file):
    content = b'x_a,geoid,x_A,"x_ $1,0"\n1,0000042,2,3e0\n'
    features_df = csv_files.read_feature_csv(spark, file(content))
    assert features_df.columns == ["x_a", "geoid", "x_A", "x_ $1,0"]
    assert tuple(features_df.first()) == (1.0, "0000042", 2.0, 3.0)


def test_feature_csv_rejects_non_numeric_values_and_missing_key(spark, file):
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        csv_files.read_feature_csv(spark, file(b"geoid,x\n01,many\n")).collect()
    with pytest.raises(SchemaError, match="geoid is missing"):
        csv_files.read_feature_csv(spark, file(b"id,x\n01,1\n"))
