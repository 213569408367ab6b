"""Tests for assembling features from the ``shares`` map column."""

from platmark.functions.columns import assemble_features
from platmark.runtime import materialize
from tests.helpers import assert_rows_equal, get_physical_plan


def test_shares_are_assembled_in_feature_order_without_per_row_sort(spark):
    rows = [
        ("1", 7, {"a_X": 0.25, "a_x": 0.75, "other": 1.0}),
        ("2", None, {"a_x": None}),
        ("3", 8, {}),
        ("4", 9, None),
    ]
    schema = "id string, n int, shares map<string, double>"
    df = materialize(spark.createDataFrame(rows, schema))
    assembled_df = assemble_features(df, ["a_x", "n", "a_X"], ["id"])
    expected = [[0.75, 7.0, 0.25], [0.0, None, 0.0], [0.0, 8.0, 0.0], None]
    assert_rows_equal(assembled_df, zip("1234", expected))
    assert_rows_equal(
        assemble_features(df, ["a_X"], ["id"]),
        zip("1234", [[0.25], [0.0], [0.0], None]),
    )
    assert "sort_array" not in get_physical_plan(assembled_df)
