"""Test array-based household answer counts, which avoid shuffling a row per city and answer."""

import random

import pytest

from platmark.operators import categories, encoding, households
from platmark.runtime import configured, materialize
from platmark.streaming import jobs
from tests.effort import measure_shuffle
from tests.helpers import assert_rows_equal, get_physical_plan, places
from tests.test_households import make_households_df

TOWNS = [f"Town {i}" for i in range(400)]


@pytest.fixture(scope="module")
def talkative(spark):
    """Return one synthetic household per town, with every categorical attribute populated."""
    attributes = households.get_categorical_attributes(
        make_households_df(spark).columns
    )
    answers = {attr.source: "x" for attr in attributes}
    return make_households_df(
        spark, *({"city": town, **answers} for town in TOWNS)
    ).repartition(2)


def test_answer_counts_are_merged_across_arrow_batches(spark):
    values = ["TRUE", None, "", "FALSE", "a\nb", "é "]
    rows = [{"city": TOWNS[n % 5 // 2], "gardening": values[n % 6]} for n in range(50)]
    raw = make_households_df(
        spark, *rows, {"city": None}, {"city": TOWNS[0], "networth": None}
    )
    matched = households.match_households(places(spark, *TOWNS[:3]), raw)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        city_rows = categories.aggregate_answers_by_city(matched).collect()
    assert sorted(row[:2] for row in city_rows) == [("1", 20), ("2", 20), ("3", 10)]
    expected = categories.tally_answers(matched).drop("attribute")
    assert_rows_equal(
        [(row.geoid, *entry) for row in city_rows for entry in zip(*row[2:])], expected
    )


def test_streaming_job_stores_one_row_per_city_and_batch(
    spark, workspace, tmp_path, talkative
):
    talkative.write.parquet(landing_dir := str(tmp_path / "landing"))
    stream_df = spark.readStream.schema(talkative.schema).parquet(landing_dir)
    job = jobs.build_household_shares_job(stream_df, places(spark, *TOWNS), workspace)
    job.catch_up()
    assert workspace["household_counts"].read().count() == len(TOWNS)
    assert_rows_equal(
        job.read().select("value", "households", "share").distinct(), [("x", 1, 1.0)]
    )


def test_household_profile_shuffles_few_rows_per_city(spark, talkative):
    matched = households.match_households(places(spark, *TOWNS), talkative)
    metrics = measure_shuffle(
        spark, lambda: encoding.build_household_profile(matched).table.rows.collect()
    )
    assert 0 < metrics.rows < 10 * len(TOWNS)


@pytest.mark.parametrize("encode", [encoding.one_hot, encoding.vocabulary])
def test_category_level_discovery_shuffles_few_rows_per_city(spark, talkative, encode):
    matched = households.match_households(places(spark, *TOWNS), talkative)
    assert (
        0
        < measure_shuffle(spark, lambda: encode(matched).collect()).rows
        < 10 * len(TOWNS)
    )


@pytest.fixture(scope="module")
def varied(spark):
    """Return one synthetic household per town, with a random half of optional attributes set."""
    attributes = households.get_categorical_attributes(
        make_households_df(spark).columns
    )
    rng = random.Random(0)
    optional_columns = [attr.source for attr in attributes if attr.default is not None]
    rows = [
        {"city": town}
        | {name: rng.choice(["A", "B", None, None]) for name in optional_columns}
        for town in TOWNS
    ]
    raw = materialize(make_households_df(spark, *rows).repartition(2))
    return households.match_households(places(spark, *TOWNS), raw)


def test_packed_aggregation_shuffles_fewer_bytes_than_arrays(spark, varied):
    unpacked = varied.locate(
        categories.add_answers(categories.build_answer_lists(varied), varied.key)
    )
    packed = categories.aggregate_answers_by_city(varied)
    assert (
        0
        < measure_shuffle(spark, packed.collect).bytes
        < 0.6 * measure_shuffle(spark, unpacked.collect).bytes
    )
    assert_rows_equal(
        *(
            categories.compute_value_shares(df, varied.categories)
            for df in (packed, unpacked)
        )
    )


def test_packing_preserves_values_with_special_characters(spark):
    # Synthetic answers that resemble the delimiters and escape sequences of a packed row.
    values = [";", "%3B", "%253B", "%", "2:0:x;1:1:y", ":", "", "\x00"]
    raw = make_households_df(spark, *({"gardening": value} for value in values * 2))
    matched = households.match_households(places(spark, "Elm"), raw)
    shares = categories.compute_value_shares(
        categories.aggregate_answers_by_city(matched), matched.categories
    )
    actual = shares.where("attribute = 'gardening'").select("value", "households")
    assert_rows_equal(actual, [(value, 2) for value in values])


def test_household_profile_keeps_answers_packed_through_joins(spark, varied):
    cities = encoding.build_household_profile(varied).cities
    totals = materialize(households.household_totals(varied)).hint("merge")
    unpacked = materialize(categories.aggregate_answers_by_city(varied)).join(
        totals, "geoid"
    )
    assert (
        0
        < measure_shuffle(spark, cities.collect).bytes
        < 0.7 * measure_shuffle(spark, unpacked.collect).bytes
    )


def test_share_names_are_built_in_batches(spark):
    towns = [f"Town {i}" for i in range(600)]
    rows = [
        {"city": town, "gardening": value}
        for town in towns
        for value in (town, None, "FALSE")
    ]
    matched = households.match_households(
        places(spark, *towns), make_households_df(spark, *rows)
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        profile = encoding.build_household_profile(matched).table.rows
        actual = {row.geoid: row.shares for row in profile.collect()}
    default_shares = {
        f"{attr.name}_{attr.default or 'x'}": 1.0 for attr in matched.categories
    }
    assert actual == {
        str(geoid): default_shares
        | {"gardening_FALSE": 2 / 3, f"gardening_{town}": 1 / 3}
        for geoid, town in enumerate(towns, start=1)
    }
    assert "lambdafunction" not in get_physical_plan(profile)


def test_duplicate_share_names_raise_an_error(spark):
    raw = make_households_df(spark, {}).selectExpr("*", "'b_c' AS a", "'c' AS a_b")
    profile = encoding.build_household_profile(
        households.match_households(places(spark, "Elm"), raw)
    )
    with pytest.raises(Exception, match="shares of the same name"):
        profile.table.rows.collect()


def test_answers_are_aggregated_across_cities_before_exploding(
    spark, talkative, monkeypatch
):
    def pooled_tally_spy(lists, attributes):
        row_counts.append(lists.count())
        return categories.pooled_tally(lists, attributes)

    row_counts = []
    matched = households.match_households(places(spark, *TOWNS), talkative)
    monkeypatch.setattr(encoding, "pooled_tally", pooled_tally_spy)
    names = encoding.build_household_profile(matched).names
    assert_rows_equal(
        names, [(attr.name, f"{attr.name}_x") for attr in matched.categories]
    )
    assert 0 < sum(row_counts) < len(TOWNS) / 10
