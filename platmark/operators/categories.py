"""Count complete households for each value of each categorical attribute.

Five in six answers are the category's default, so only non-default answers are counted (a *tally*)
and the default's count is derived by subtraction. Tallies of disjoint sets of rows are additive.

A tally has one row per city and value. ``aggregate_answers_by_city`` stores the same counts in
arrays, one row per city, so far fewer rows are shuffled. Rows are packed to reduce shuffle size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_union,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    inline_outer,
    lit,
    posexplode_outer,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from platmark.functions.columns import text_array
from platmark.operators import answer_lists
from platmark.operators.households import Households
from platmark.sources.household_layout import Attribute

# The slot is the attribute's index in the list of categories.
ANSWER_COUNT_KEYS = ("slot", "attribute", "value")

_COLUMNS_PER_SCAN = 42


def unpivot_non_default_answers(households: Households) -> DataFrame:
    """Unpivot non-default answers into rows of household ``key``, ``slot`` and ``value``.

    Whole-stage codegen only covers scans of up to 100 columns; wider rows are copied field by
    field through every operator. The categories are therefore read a few dozen at a time.
    """
    categories = households.categories
    key_cols = households.key
    value = col("value")
    chunks = (
        households.complete(categories[start : start + _COLUMNS_PER_SCAN])
        .select(*key_cols, posexplode_outer("answers").alias("offset", "value"))
        .selectExpr(*key_cols, f"{start} + offset AS slot", "value")
        for start in range(0, len(categories), _COLUMNS_PER_SCAN)
    )
    is_non_default = value.isNotNull() & ~value.eqNullSafe(slot_default(categories))
    return reduce(DataFrame.union, chunks).where(is_non_default)


def count_answers(answers: DataFrame, households: Households) -> DataFrame:
    """Count ``households`` per unpivoted answer, aggregating before the join to cities."""
    counts = answers.groupBy(answers.columns).agg(count("*").alias("households"))
    return households.locate(counts).withColumn(
        "attribute", slot_name(households.categories)
    )


def tally_answers(households: Households) -> DataFrame:
    """Count complete households by ``geoid`` and ``ANSWER_COUNT_KEYS``, excluding defaults."""
    return count_answers(unpivot_non_default_answers(households), households)


def build_answer_lists(households: Households) -> DataFrame:
    """Pre-aggregate complete households into ``answer_lists`` by ``key``, without a shuffle."""
    key = households.key
    categories = households.categories
    answers = households.complete(categories).select(*key, "answers")
    count_fn = partial(answer_lists.count, key, [attr.default for attr in categories])
    key_schema = ", ".join(f"{name} string" for name in key)
    return answers.mapInArrow(
        count_fn, f"{key_schema}, {answer_lists.ANSWER_LIST_SCHEMA}"
    )


def add_answers(lists: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum partial ``answer_lists`` into one row per ``key``."""
    sorted_lists = lists.repartition(*key).sortWithinPartitions(*key)
    return sorted_lists.mapInArrow(partial(answer_lists.add_up, key), lists.schema)


def pack_answers_by_city(households: Households) -> DataFrame:
    """Return one packed ``answer_lists`` row per ``geoid``, aggregating before the city join."""
    key = households.key
    categories = households.categories
    answers = households.complete(categories).select(*key, "answers")
    schema = ", ".join(
        [*(f"{name} string" for name in key), "total long, answers string"]
    )
    count_fn = partial(answer_lists.count, key, [attr.default for attr in categories])
    counts = answers.mapInArrow(_chain_transforms(count_fn, answer_lists.pack), schema)
    merge_fn = _chain_transforms(
        answer_lists.unpack, partial(answer_lists.add_up, key), answer_lists.pack
    )
    sorted_counts = counts.repartition(*key).sortWithinPartitions(*key)
    return households.locate(sorted_counts.mapInArrow(merge_fn, schema))


def aggregate_answers_by_city(households: Households) -> DataFrame:
    """Return one unpacked ``answer_lists`` row per ``geoid``."""
    packed = pack_answers_by_city(households)
    return packed.mapInArrow(answer_lists.unpack, _unpacked_schema(packed))


def pooled_tally(lists: DataFrame, categories: Sequence[Attribute]) -> DataFrame:
    """Aggregate ``answer_lists`` into a single tally across all cities."""
    entries = lists.select(inline(arrays_zip("slots", "answers", "counts")))
    by_level = entries.toDF("slot", "value", "households").groupBy("slot", "value")
    counts = by_level.agg(F.sum("households").alias("households"))
    return counts.withColumn("attribute", slot_name(categories))


def merge_answers_per_batch(packed: DataFrame) -> DataFrame:
    """Merge packed rows into one ``answer_lists`` row per Arrow batch, regardless of city."""
    counts = packed.select("total", "answers")
    return counts.mapInArrow(answer_lists.pool, answer_lists.ANSWER_LIST_SCHEMA)


def answers_with_defaults(categories: Sequence[Attribute]) -> Column:
    """Convert ``answer_lists`` to an array of ``(slot, value, households)``, including defaults."""
    defaults = [attr.default for attr in categories]
    add_defaults = answer_lists.with_defaults

    def to_entries(
        total: pa.Array, slots: pa.Array, answers: pa.Array, counts: pa.Array
    ) -> pa.Array:
        return add_defaults(defaults, total, slots, answers, counts)

    entries_udf = arrow_udf(
        to_entries, "array<struct<slot: int, value: string, households: long>>"
    )
    return entries_udf("total", "slots", "answers", "counts")


def compute_overall_counts(
    tally: DataFrame, categories: Sequence[Attribute]
) -> DataFrame:
    """Compute value counts across all cities, including defaults."""
    overall_tally = tally.groupBy(*ANSWER_COUNT_KEYS).agg(
        F.sum("households").alias("households")
    )
    return compute_value_counts(overall_tally, categories)


def compute_value_counts(
    tally: DataFrame, categories: Sequence[Attribute], *by: str
) -> DataFrame:
    """Count households per attribute and value, including defaults. Scans the tally twice."""
    # Each group collects at most one entry per category, regardless of cardinality.
    groups = (
        tally.groupBy(*by, "slot")
        .agg(F.sum("households").alias("answered"))
        .groupBy(*by)
        .agg(collect_list(struct("slot", "answered")).alias("slots"))
    )
    all_slots = sequence(lit(0), lit(len(categories) - 1))
    # Required attributes are never null here, so the largest count is the group size.
    with_totals = groups.withColumn("total", array_max("slots.answered"))
    # array_union puts the answered slots first, so arrays_zip pads the remaining slots with null.
    slots = arrays_zip(array_union("slots.slot", all_slots), "slots.answered")
    defaults = with_totals.select(
        *by, "total", inline(slots).alias("slot", "answered")
    ).select(
        *by,
        slot_name(categories).alias("attribute"),
        slot_default(categories).alias("value"),
        (col("total") - coalesce("answered", lit(0))).alias("households"),
    )
    return tally.select(*defaults.columns).union(defaults.where(col("households") > 0))


def compute_value_shares(
    counts: DataFrame, categories: Sequence[Attribute]
) -> DataFrame:
    """Compute each value's household count and share per city from a tally or ``answer_lists``."""
    lists = _to_answer_lists(counts, categories) if "slot" in counts.columns else counts
    return lists.select(
        "geoid", "total", inline_outer(answers_with_defaults(categories))
    ).select(
        "geoid",
        slot_name(categories).alias("attribute"),
        "value",
        "households",
        (col("households") / col("total")).alias("share"),
    )


def slot_name(categories: Sequence[Attribute]) -> Column:
    """Look up the name of the category indexed by the ``slot`` column."""
    return text_array(attr.name for attr in categories)[col("slot")]


def slot_default(categories: Sequence[Attribute]) -> Column:
    """Look up the default value of the category indexed by the ``slot`` column."""
    return text_array(attr.default for attr in categories)[col("slot")]


def _unpacked_schema(packed: DataFrame) -> StructType:
    _, *array_fields = StructType.fromDDL(answer_lists.ANSWER_LIST_SCHEMA)
    return StructType([*packed.drop("answers").schema, *array_fields])


def _chain_transforms(*transforms: Callable) -> Callable:
    return lambda batches: reduce(
        lambda acc, transform: transform(acc), transforms, batches
    )


def _to_answer_lists(tally: DataFrame, categories: Sequence[Attribute]) -> DataFrame:
    required_attr = next(attr.name for attr in categories if attr.default is None)
    cities = tally.groupBy("geoid").agg(
        F.sum(when(col("attribute") == required_attr, col("households"))).alias(
            "total"
        ),
        collect_list(struct("slot", "value", "households")).alias("entries"),
    )
    lists = cities.select(
        "geoid", "total", "entries.slot", "entries.value", "entries.households"
    )
    return lists.toDF("geoid", "total", "slots", "answers", "counts")
