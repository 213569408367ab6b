"""Test feature table unpivoting and screening, whether or not the share names fit in one row."""

import pytest

from platmark.operators import feature_table, screening
from platmark.runtime import materialize, create_local_dataframe
from tests.helpers import assert_rows_equal, get_physical_plan


@pytest.fixture(scope="module")
def towns(spark):
    rows = [
        ("1", 6.0, 1.0, {"a_X": 0.25, "a_x": 0.75}),
        ("2", 9.0, 3.0, {"a_x": 1.0}),
        ("3", 8.0, 4.0, {"a_X": 1.0}),
    ]
    schema = "geoid string, sales double, tax double, shares map<string, double>"
    names = [("a", "a_X"), ("a", "a_x"), ("a", "a_elsewhere")]
    return feature_table.FeatureTable(
        materialize(spark.createDataFrame(rows, schema)),
        create_local_dataframe(spark, names, "attribute string, feature string"),
    )


def test_small_share_vocabulary_is_unpivoted_without_a_join(towns, monkeypatch):
    cells = towns.cells()
    assert "Join" not in get_physical_plan(cells)
    expected = {"sales": 9.0, "tax": 3.0, "a_X": 0.0, "a_x": 1.0, "a_elsewhere": 0.0}
    assert_rows_equal(cells.where("geoid = '2'").drop("geoid"), expected.items())
    monkeypatch.setattr(feature_table, "_NAMES_PER_ROW", 2)
    assert "Join" in get_physical_plan(towns.cells())
    assert_rows_equal(cells, towns.cells(), 0)


def test_small_feature_set_is_screened_by_position(towns, monkeypatch):
    scores = screening.screen_table(towns, "sales")
    assert "hashpartitioning(feature" not in get_physical_plan(scores)
    monkeypatch.setattr(feature_table, "_NAMES_PER_ROW", 2)
    scores_by_name = screening.screen_table(towns, "sales")
    assert "hashpartitioning(feature" in get_physical_plan(scores_by_name)
    assert scores.dtypes == scores_by_name.dtypes
    assert_rows_equal(scores, scores_by_name)
