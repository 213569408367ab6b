"""Tests for merging deliveries and price loads into stored tables, using synthetic files."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import raise_error

from platmark import Rules, cli
from platmark.operators.sales import sales_target, spelling_counts
from platmark.plans import upkeep
from platmark.sources.deliveries import good_records
from tests.helpers import assert_rows_equal, table


def make_delivery(file_id, day, *records):
    content = "\n".join(["header", *records]).encode()
    delivered_at = datetime(2025, 9, day, tzinfo=UTC)
    return {"file_id": file_id, "delivered_at": delivered_at, "content": content}


def make_sale_line(sale_id, city, status=""):
    return f"{sale_id},{status},Regular,2020-01-01,{city},OR,"


def make_sales_export_df(spark, *id_city_pairs):
    rows = [{"sale_id": sale_id, "city": city} for sale_id, city in id_city_pairs]
    return table(
        spark, "home_sales", *rows, type="Regular", closed_date="2020-01-01", state="OR"
    )


DELIVERIES = [
    make_delivery(
        9, 1, make_sale_line(1, "oldest"), make_sale_line(3, "new"), "broken"
    ),
    make_delivery(1, 2, make_sale_line(1, "loses the tie")),
    make_delivery(
        2,
        2,
        make_sale_line(1, "wins"),
        make_sale_line(1, "wins"),
        make_sale_line(1, ""),
    ),
]


@pytest.mark.parametrize(
    "batches", [[(0, 1, 2)], [(0,), (1, 2)], [(2,), (0, 1), (0, 2)]]
)
def test_merge_keeps_latest_delivery_regardless_of_arrival_order(
    spark, workspace, batches
):
    upkeep.initialize_sales_table(
        make_sales_export_df(spark, (1, "a"), (1, "b"), (2, "c"), (2, "c")), workspace
    )
    for batch in batches:
        upkeep.merge_deliveries(
            table(spark, "sale_files", *(DELIVERIES[i] for i in batch)), workspace
        )
    expected = [(1, "wins"), (1, None), (2, "c"), (2, "c"), (3, "new")]
    assert_rows_equal(
        upkeep.load_current_sales(workspace).select("sale_id", "city"), expected
    )
    assert_rows_equal(
        workspace["rejected_sales"].read(), [(9, "field count", "broken")]
    )


def test_single_correction_does_not_rewrite_or_reaggregate_export(
    spark, workspace, monkeypatch
):
    aliases_df = table(spark, "city_aliases")
    input_row_counts = []
    upkeep.initialize_sales_table(
        make_sales_export_df(spark, *enumerate(["Elm"] * 50), (None, "Elm")), workspace
    )
    upkeep.initialize_sales_target(aliases_df, workspace)
    folders_before = workspace["sales"].folders()

    def spelling_counts_spy(sales, rules):
        input_row_counts.append(sales.count())
        return spelling_counts(sales, rules)

    monkeypatch.setattr(upkeep, "spelling_counts", spelling_counts_spy)
    upkeep.merge_deliveries(table(spark, "sale_files", DELIVERIES[1]), workspace)
    assert_rows_equal(
        upkeep.refresh_sales_target(aliases_df, workspace),
        [("Elm", "OR", 51, 50, "changed")],
    )
    assert workspace["sales"].folders() == folders_before and input_row_counts == [1, 1]
    assert workspace["sales_deliveries"].read().count() == 1


def test_compaction_preserves_sales_and_delivery_precedence(spark, workspace):
    aliases_df = table(spark, "city_aliases")
    rules = Rules(min_sales=1)
    upkeep.initialize_sales_table(
        make_sales_export_df(spark, (1, "a"), (2, "c")), workspace
    )
    upkeep.initialize_sales_target(aliases_df, workspace, rules)
    upkeep.merge_deliveries(table(spark, "sale_files", DELIVERIES[2]), workspace)
    cli.main(["fold", "--output", workspace.path])
    assert workspace["sales_deliveries"].read().isEmpty()
    upkeep.merge_deliveries(table(spark, "sale_files", DELIVERIES[0]), workspace)
    expected = [(1, "wins"), (1, None), (2, "c"), (3, "new")]
    assert_rows_equal(
        upkeep.load_current_sales(workspace).select("sale_id", "city"), expected
    )
    upkeep.refresh_sales_target(aliases_df, workspace, rules)
    assert_rows_equal(
        workspace["sales_target"].read(),
        [(city, "OR", 1) for city in ("wins", "c", "new")],
    )


def test_failed_merge_leaves_table_unchanged(spark, workspace, monkeypatch):
    def failing_good_records(parsed_df):
        return good_records(parsed_df).withColumn(
            "city", raise_error("stopped").cast("string")
        )

    upkeep.initialize_sales_table(make_sales_export_df(spark, (1, "a")), workspace)
    monkeypatch.setattr(upkeep.deliveries, "good_records", failing_good_records)
    with pytest.raises(Exception, match="stopped"):
        upkeep.merge_deliveries(table(spark, "sale_files", *DELIVERIES), workspace)
    assert_rows_equal(
        upkeep.load_current_sales(workspace), make_sales_export_df(spark, (1, "a"))
    )


def test_corrections_add_remove_and_change_labels(spark, workspace):
    sales_df = make_sales_export_df(
        spark, *enumerate(["Fall"] * 6 + ["Rise"] * 5 + ["Grow"] * 6 + ["Same"] * 6)
    )
    aliases_df = table(spark, "city_aliases")
    workspace["sales_target"].replace(sales_target(sales_df, aliases_df))
    upkeep.initialize_sales_table(sales_df, workspace)
    delivery = make_delivery(
        1,
        1,
        make_sale_line(0, "Rise"),
        make_sale_line(1, "Fall", "Cancelled"),
        make_sale_line(99, "Grow"),
    )
    upkeep.merge_deliveries(table(spark, "sale_files", delivery), workspace)

    changes_df = upkeep.refresh_sales_target(aliases_df, workspace).drop("state")
    expected = [
        ("Fall", 6, None, "removed"),
        ("Rise", None, 6, "added"),
        ("Grow", 6, 7, "changed"),
    ]
    assert_rows_equal(changes_df, expected)
    recomputed_df = sales_target(upkeep.load_current_sales(workspace), aliases_df)
    assert_rows_equal(workspace["sales_target"].read(), recomputed_df)


def test_price_upsert_handles_out_of_order_and_duplicate_loads(spark, workspace):
    def make_prices_df(month, *rows):
        defaults = {"geoid_sk": "geoId/01", "reportdate": date(2020, 1, 31)}
        return table(
            spark, "home_prices", *rows, **defaults, loaded_at=datetime(2025, month, 1)
        )

    older_df = make_prices_df(
        1, {"median_price": 9}, {"median_price": 1, "reportdate": date(2021, 1, 31)}
    )
    newer_df = make_prices_df(
        2, {"median_price": 5}, {"geoid_sk": None}, {"geoid_sk": None}
    )
    for batch_df in (newer_df, older_df, newer_df):
        upkeep.upsert_prices(batch_df, workspace)
    expected = [("01", date(2020, 1, 31), 5.0), ("01", date(2021, 1, 31), 1.0)]
    assert_rows_equal(upkeep.load_current_prices(workspace), expected)
    assert workspace["rejected_prices"].read().count() == 2
