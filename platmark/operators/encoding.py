"""Encode categorical household attributes: vocabulary, one-hot encoding and per-city shares."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    from_json,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
)

from platmark.functions.columns import SHARES_COLUMN, int_array, text_array
from platmark.operators import answer_lists
from platmark.operators.categories import (
    compute_overall_counts,
    pack_answers_by_city,
    merge_answers_per_batch,
    pooled_tally,
    slot_default,
    slot_name,
    tally_answers,
)
from platmark.operators.feature_table import FeatureTable
from platmark.operators.households import (
    Households,
    household_totals,
    compute_overall_completeness,
)
from platmark.operators.joins import measured
from platmark.operators.ordering import with_preceding_weight
from platmark.runtime import materialize, run_concurrently
from platmark.sources.household_layout import NUMERIC_ATTRIBUTES, Attribute

# Maximum number of levels inlined as literals in a query plan; larger vocabularies are joined.
MAX_LEVELS = 4_000

# An (attribute, value) pair.
Level = tuple[str, str]


@dataclass(frozen=True)
class HouseholdProfile:
    """Per-city means and answer counts, with metrics on households dropped as incomplete."""

    cities: DataFrame
    names: DataFrame
    categories: tuple[Attribute, ...]
    completeness: dict[str, float]

    @property
    def table(self) -> FeatureTable:
        """The feature table of means and shares for every city."""
        return FeatureTable(self._features(self.cities, ["geoid"]), self.names)

    def enrich(self, base: DataFrame) -> DataFrame:
        """Join means and shares onto ``base``, computing shares only for the matching cities."""
        return self._features(
            self.cities.join(base.hint("merge"), "geoid"), base.columns
        )

    def _features(self, cities: DataFrame, keep: Sequence[str]) -> DataFrame:
        names, defaults = zip(*((attr.name, attr.default) for attr in self.categories))
        shares = lit(None).cast("map<string, double>").alias(SHARES_COLUMN)
        return cities.select(*keep, *NUMERIC_ATTRIBUTES, "total", "answers").mapInArrow(
            partial(answer_lists.shares, names, defaults),
            cities.select(*keep, *NUMERIC_ATTRIBUTES, shares).schema,
        )


def vocabulary(households: Households) -> DataFrame:
    """Return every level found in complete households, with its one-hot feature name and index."""
    return _index_levels(
        materialize(_count_overall_answers(households)), households.categories
    )


def one_hot(households: Households, max_levels: int = MAX_LEVELS) -> DataFrame:
    """Return each complete household's numeric attributes, with its one-hot indices in ``ones``.

    A small vocabulary is applied without a shuffle; a larger one is joined.
    """
    categories = households.categories
    cols = [*households.key, "household_id", *NUMERIC_ATTRIBUTES]
    levels = _collect_levels(_count_overall_answers(households), categories, max_levels)
    if levels is None:
        level_indices = _join_level_indices(households).hint("merge")
        encoded = (
            households.complete()
            .select(*cols)
            .join(level_indices, [*households.key, "household_id"])
        )
    else:
        indices_col = _encode_level_indices(categories, levels).alias("ones")
        encoded = households.complete(categories).select(*cols, indices_col)
    return households.locate(encoded)


def build_household_profile(households: Households) -> HouseholdProfile:
    """Build means and shares for each city with a complete household, at any cardinality."""

    def compute_totals() -> tuple[DataFrame, dict[str, float]]:
        totals = materialize(household_totals(households))
        return totals, compute_overall_completeness(totals)

    def compute_counts() -> tuple[DataFrame, DataFrame]:
        packed = materialize(pack_answers_by_city(households))
        return packed, materialize(
            pooled_tally(merge_answers_per_batch(packed), households.categories)
        )

    spark = households.cleaned.sparkSession
    (cities, tally), (totals, completeness) = run_concurrently(
        spark, compute_counts, compute_totals
    )
    # The merge hint prevents Spark from broadcasting strings whose size it cannot estimate.
    cities = cities.join(totals.hint("merge"), "geoid")
    names = compute_overall_counts(tally, households.categories).select(
        "attribute", _feature_name()
    )
    return HouseholdProfile(cities, names, households.categories, completeness)


def _feature_name() -> Column:
    return concat_ws("_", "attribute", "value").alias("feature")


def _count_overall_answers(households: Households) -> DataFrame:
    return pooled_tally(
        merge_answers_per_batch(pack_answers_by_city(households)), households.categories
    )


def _index_levels(tally: DataFrame, categories: Sequence[Attribute]) -> DataFrame:
    counts = materialize(compute_overall_counts(tally, categories))
    return with_preceding_weight(counts, [], ["attribute", "value"], lit(1)).select(
        "attribute",
        "value",
        _feature_name(),
        col("preceding").cast("int").alias("position"),
        "households",
    )


def _collect_levels(
    tally: DataFrame, categories: Sequence[Attribute], limit: int
) -> list[Level] | None:
    """Collect and sort the observed levels, or return None if the tally has more than ``limit``."""
    rows = tally.groupBy("attribute", "value").agg(F.sum("households")).take(limit + 1)
    if len(rows) > limit:
        return None
    non_default_counts = Counter()
    for attribute, _, count in rows:
        non_default_counts[attribute] += count
    total = max(non_default_counts.values(), default=0)
    defaulted = [attr for attr in categories if non_default_counts[attr.name] < total]
    return sorted(
        [row[:2] for row in rows] + [(attr.name, attr.default) for attr in defaulted]
    )


def _encode_level_indices(
    categories: Sequence[Attribute], levels: Sequence[Level]
) -> Column:
    """Encode a household's value for each category as an index into ``levels``."""
    lookups = {attr.name: {} for attr in categories}
    for index, (attribute, value) in enumerate(levels):
        lookups[attribute][value] = index
    indices = from_json(lit(json.dumps([*lookups.values()])), "array<map<string, int>>")
    defaults = int_array(lookups[attr.name].get(attr.default) for attr in categories)
    return transform(
        "answers",
        lambda value, slot: when(value.isNull(), defaults[slot]).otherwise(
            indices[slot][value]
        ),
    )


def _join_level_indices(households: Households) -> DataFrame:
    # At high cardinality, use one row per value so even a single city is spread across all tasks.
    indexed_levels = _index_levels(tally_answers(households), households.categories)
    exploded_answers = posexplode("answers").alias("slot", "value")
    value = coalesce("value", slot_default(households.categories))
    return (
        households.complete(households.categories)
        .select(*households.key, "household_id", exploded_answers)
        .withColumns({"attribute": slot_name(households.categories), "value": value})
        .join(measured(indexed_levels), ["attribute", "value"])
        .groupBy(*households.key, "household_id")
        .agg(sort_array(collect_list("position")).alias("ones"))
    )
