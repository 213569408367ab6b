"""Test the column expression helpers."""

import math
import random
import sys
from datetime import date

import pytest
import regex
from pyspark.sql.functions import col

from platmark.functions import columns, numbers, statistics, text
from platmark.runtime import configured, create_local_dataframe
from tests import helpers
from tests.helpers import assert_rows_equal


def assert_function_cases(spark, function, input_types, cases):
    """Assert that ``function`` maps the leading values of each case to its last value."""
    schema = ", ".join(
        f"c{index} {dtype}" for index, dtype in enumerate(input_types.split())
    )
    df = create_local_dataframe(spark, [case[:-1] for case in cases], schema)
    results = [
        value for (value,) in df.select(function(*map(col, df.columns))).collect()
    ]
    assert results == [case[-1] for case in cases]


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_integer_conversion_rounds_half_away_from_zero(spark, either_ansi_mode):
    cases = [
        (2.5, 3),
        (-2.5, -3),
        (2.7, 3),
        (0.49999999999999994, 0),
        (2.0**52 + 1, 2**52 + 1),
    ]
    invalid_cases = [
        (value, None) for value in (None, math.nan, math.inf, -math.inf, 2.0**63)
    ]
    assert_function_cases(
        spark, numbers.whole, "double", [*cases, *invalid_cases, (-(2.0**63), -(2**63))]
    )


def test_finite_replaces_nan_and_infinity_with_null(spark):
    cases = [
        (-1.5, -1.5),
        (math.nan, None),
        (math.inf, None),
        (-math.inf, None),
        (None, None),
    ]
    assert_function_cases(spark, numbers.finite, "double", cases)


def test_ratios_return_zero_for_zero_denominator_and_otherwise_propagate_nulls(
    spark, either_ansi_mode
):
    undefined_cases = [(1, 0, 0.0), (None, 0, 0.0), (1, None, None), (None, 4, None)]
    assert_function_cases(
        spark, numbers.safe_ratio, "long long", [(1, 4, 0.25), *undefined_cases]
    )
    assert_function_cases(
        spark, numbers.complement_ratio, "long long", [(5, 4, -0.25), *undefined_cases]
    )
    growth_cases = [
        (4, 5, 0.25),
        (0, None, 0.0),
        (None, 1, None),
        (-(2**62), 2**62, -2.0),
    ]
    assert_function_cases(spark, numbers.growth_rate, "long long", growth_cases)


def test_parse_date_accepts_only_valid_dates_in_supported_formats(
    spark, either_ansi_mode
):
    valid = ["2020-02-29", "2020-02-29 23:59:59", "2/29/2020", "02/29/2020"]
    invalid = [
        None,
        "",
        "TBD",
        "2021-02-29",
        "2020-2-29",
        "2020-02-29T10:00:00",
        "2020-02-29 24:00:00",
        "2020-02-29\n",
        " 2/29/2020",
        "29/2/2020",
        "2/29/20",
        "0000-01-01",
        "2020",
    ]
    cases = [(value, date(2020, 2, 29)) for value in valid] + [
        (value, None) for value in invalid
    ]
    assert_function_cases(spark, text.parse_date, "string", cases)


def test_whitespace_constant_matches_unicode_property():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assert sorted(text.WHITE_SPACE) == regex.findall(r"\p{White_Space}", all_chars)


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    padded = f"{text.WHITE_SPACE}Oak \tHill{text.WHITE_SPACE}"
    assert_function_cases(
        spark,
        text.strip,
        "string",
        [(padded, "Oak \tHill"), ("\xa0", ""), (None, None)],
    )


def test_recode_does_not_chain_mappings(spark):
    cases = [("a", "b"), ("b", "c"), ("ab", "ab"), (None, None)]
    assert_function_cases(
        spark, lambda value: text.recode(value, {"a": "b", "b": "c"}), "string", cases
    )


def test_drop_undecodable_matches_python_decode(spark):
    # Synthetic byte strings mixing ASCII, valid UTF-8 and every kind of malformed sequence.
    fragments = [
        b"a",
        b",",
        b'"',
        b"\n",
        *(bytes([byte]) for byte in range(0x80, 0x100, 3)),
    ]
    fragments += [
        "ñ€😀".encode(),
        b"\xe2\x82",
        b"\xf0\x9f\x98",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
    ] * 3
    rng = random.Random(1)
    samples = [
        b"".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3_000)
    ]
    cases = [(sample, sample.decode(errors="ignore")) for sample in samples]
    assert_function_cases(spark, text.drop_undecodable, "binary", cases)


@pytest.mark.parametrize("escaped", ["true", "false"])
def test_sql_literals_round_trip_in_both_escape_modes(spark, escaped):
    values = [
        "",
        "$1,000 to $1,999",
        "it's",
        'a"b',
        "a\\n",
        "${env:HOME}",
        "a\nb",
        "ñ",
        None,
    ]
    with configured(spark, {"spark.sql.parser.escapedStringLiterals": escaped}):
        assert spark.range(1).select(columns.text_array(values)).first()[0] == values


def test_deduplicate_names_resolves_case_insensitive_collisions():
    assert columns.deduplicate_names(["a", "A", "a~2", "b", "a"]) == [
        "a",
        "A~2",
        "a~2~2",
        "b",
        "a~3",
    ]


def test_to_long_preserves_case_and_special_characters_in_column_names(spark):
    names = ["x_a", "x_A", "x_ $1,0.0/`"]
    wide_df = create_local_dataframe(
        spark, [("01", 1.0, 2, None)], "k string, a double, b long, c double"
    )
    long_df = columns.to_long(wide_df.toDF("geoid", *names))
    assert_rows_equal(long_df, zip(["01"] * 3, names, [1.0, 2.0, None]))


def test_assemble_features_rejects_missing_columns(spark):
    with pytest.raises(ValueError, match="'X', 'z'"):
        columns.assemble_features(
            helpers.make_numeric_df(spark, x=[1]), ["x", "X", "z"]
        )


def test_undefined_statistics_are_null(spark, either_ansi_mode):
    df = helpers.make_numeric_df(spark, flat=[0.1] * 7, x=range(7)).repartition(3)
    constant, x = col("flat"), col("x")
    agg_exprs = [
        statistics.correlation(constant, x),
        statistics.r2(constant, x),
        statistics.adjusted_r2(x, constant, 6),
        statistics.sample_skewness(constant),
    ]
    assert tuple(df.agg(*agg_exprs).first()) == (None, None, None, 0.0)
    assert tuple(df.limit(2).agg(*agg_exprs).first()) == (None,) * 4
    assert tuple(df.limit(0).agg(*agg_exprs).first()) == (None,) * 4
