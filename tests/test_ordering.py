"""Test distributed running totals, ranks and medians against brute-force results."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count, desc, lit

from platmark.operators.medians import aggregate_with_medians
from platmark.operators.ordering import with_preceding_weight, with_rank
from platmark.runtime import configured, create_local_dataframe
from tests.helpers import assert_rows_equal


@pytest.fixture(autouse=True)
def many_ranges(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def records():
    """Return skewed (group, a, b) rows: about half share one group and a third share one ``a`` value."""
    rng = random.Random(3)
    groups = ["hot"] * 8 + [None, *"abcdefg"]
    rows = [
        (rng.choice(groups), rng.choice([5.0, None, rng.gauss(5, 9)]), rng.random())
        for _ in range(900)
    ]
    return [*rows, ("even", 1.0, None), ("even", 4.0, None), ("lone", -0.0, 2.0)]


@pytest.fixture
def rows(spark, records):
    return create_local_dataframe(spark, records, "g string, a double, b double")


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"max_group_rows": 100},
        {"max_group_rows": 1},
        {"max_group_rows": 1, "max_listed_groups": 2},
    ],
    ids=[
        "no crowded group",
        "one crowded group",
        "most are crowded",
        "too many to list",
    ],
)
def test_medians_are_exact_for_all_skew_thresholds(rows, records, limits):
    groups = defaultdict(list)
    for group, *values in records:
        groups[group].append(values)

    def compute_median(values):
        non_null_values = [value for value in values if value is not None]
        return statistics.median(non_null_values) if non_null_values else None

    expected = [
        (group, len(group_rows), *map(compute_median, zip(*group_rows)))
        for group, group_rows in groups.items()
    ]
    count_expr = count("*").alias("size")
    assert_rows_equal(
        aggregate_with_medians(rows, ["g"], ["a", "b"], [count_expr], **limits),
        expected,
        0,
    )


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_ties_share_a_rank(rows, records, groups):
    non_null_rows = [(group, a) for group, a, _ in records if a is not None]
    expected = [
        (
            group,
            a,
            1
            + sum(
                other_a > a
                for other_group, other_a in non_null_rows
                if other_group == group or not groups
            ),
        )
        for group, a in non_null_rows
    ]
    assert_rows_equal(
        with_rank(rows.dropna(subset="a").drop("b"), "a", groups), expected
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    totals_df = with_preceding_weight(spark.range(500), [], [desc("id")], col("id"))
    assert_rows_equal(
        totals_df, [(row_id, sum(range(row_id + 1, 500))) for row_id in range(500)]
    )
    assert with_preceding_weight(spark.range(0), [], ["id"], lit(1)).collect() == []
