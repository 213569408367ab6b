"""Tests for train/test splits."""

import hashlib
import math

import pytest
from pyspark.sql.functions import lpad

from platmark import Rules
from platmark.operators.splits import (
    exact_split,
    compute_test_size,
    assign_stable_split,
)
from platmark.queries.training import parcel_stable_split
from tests.helpers import assert_rows_equal


def test_compute_test_size_rounds_up_without_float_error():
    assert [compute_test_size(row_count) for row_count in (0, 1, 20, 21, 61, 100)] == [
        0,
        1,
        3,
        4,
        10,
        15,
    ]
    assert compute_test_size(100, Rules(test_share=0.07)) == 7


@pytest.mark.parametrize(
    ("rows", "partitions", "rules"),
    [
        (0, 1, Rules()),
        (1, 1, Rules()),
        (61, 1, Rules()),
        (61, 8, Rules()),
        (50_000, 8, Rules()),
        (500, 3, Rules(seed=7, test_share=1)),
        (500, 3, Rules(seed=7, test_share=0)),
    ],
)
def test_exact_split_holds_out_smallest_hashes(spark, rows, partitions, rules):
    keys = [f"{i:07d}" for i in range(rows)]
    keys.sort(key=lambda key: hashlib.md5(f"{rules.seed}:{key}".encode()).hexdigest())
    test_size = compute_test_size(rows, rules)
    df = spark.range(rows, numPartitions=partitions).select(
        lpad("id", 7, "0").alias("geoid")
    )
    split = exact_split(df, "geoid", rules)
    assert (split.train_rows, split.test_rows) == (rows - test_size, test_size)
    assert_rows_equal(
        split.mark(df), zip(keys, ["test"] * test_size + ["train"] * (rows - test_size))
    )


def test_stable_split_depends_on_seed_but_not_other_rows(spark):
    def with_split(df, rules=Rules()):
        return df.withColumn("split", assign_stable_split("id", rules)).where(
            "id < 100"
        )

    assert_rows_equal(
        with_split(spark.range(100)), with_split(spark.range(5_000).repartition(5))
    )
    assert (
        with_split(spark.range(100)).collect()
        != with_split(spark.range(100), Rules(seed=1)).collect()
    )


def test_parcel_split_ratio_holds_across_id_ranges_and_states(spark, data_dir):
    parcels_pdf = spark.read.parquet(f"{data_dir}/parcels.parquet").toPandas()
    splits_pdf = (
        parcel_stable_split(spark, data_dir).toPandas().sort_values("parcel_id")
    )
    assert list(splits_pdf.parcel_id) == sorted(set(parcels_pdf.parcel_id))

    joined_pdf = (
        parcels_pdf[["parcel_id", "stateorprovince"]]
        .drop_duplicates()
        .merge(splits_pdf)
    )
    state_groups = [subset for _, subset in joined_pdf.groupby("stateorprovince")]
    for subset in (
        splits_pdf,
        splits_pdf[: len(splits_pdf) // 2],
        splits_pdf[len(splits_pdf) // 2 :],
        *state_groups,
    ):
        tolerance = 1 + 5 * math.sqrt(0.15 * 0.85 * len(subset))
        assert abs((subset.split == "test").sum() - 0.15 * len(subset)) <= tolerance
