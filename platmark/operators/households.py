"""Clean household records, match them to cities and compute per-city aggregates."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, expr, lit, when

from platmark.functions.columns import all_not_null
from platmark.functions.numbers import safe_ratio, whole
from platmark.functions.statistics import total
from platmark.functions.text import sql_literal, sql_name
from platmark.operators.cities import (
    CITY_COLUMNS,
    NAME_JOIN_KEY,
    get_city_join_keys,
    normalize_city_name,
)
from platmark.operators.joins import measured
from platmark.rules import DEFAULT_RULES, Rules
from platmark.runtime import has_fewer_partitions_than_cores
from platmark.sources.household_layout import (
    CORE_ATTRIBUTES,
    NUMERIC_ATTRIBUTES,
    REQUIRED_ATTRIBUTES,
    Attribute,
    resolve_attributes,
)


@dataclass(frozen=True)
class Households:
    """Cleaned households, with a ``places`` lookup if they are not yet matched to cities."""

    cleaned: DataFrame
    categories: tuple[Attribute, ...]
    places: DataFrame | None = None

    @classmethod
    def from_records(cls, records: DataFrame) -> Households:
        """Create an instance from the output of ``household_records``."""
        return cls(
            records,
            get_categorical_attributes(set(records.columns) - set(CITY_COLUMNS)),
        )

    def only(self, names: Collection[str]) -> Households:
        """Return a copy with only the named categories and the required ones used for totals."""
        selected = (
            attr
            for attr in self.categories
            if attr.name in names or attr.default is None
        )
        return replace(self, categories=tuple(selected))

    @property
    def key(self) -> list[str]:
        """The grouping columns used to aggregate households before the city lookup."""
        return ["geoid"] if self.places is None else NAME_JOIN_KEY

    def rows(self, categories: Sequence[Attribute] = ()) -> DataFrame:
        """Select ``key``, ``household_id``, the numeric attributes, ``complete`` and ``answers``.

        ``answers`` is an array with one value for each of ``categories``, where null means the
        default. Packing them early avoids passing hundreds of columns to downstream operators.
        """
        answers_expr = f"array({', '.join(sql_name(attr.name) for attr in categories)})"
        return self.cleaned.select(
            *self.key,
            "household_id",
            *NUMERIC_ATTRIBUTES,
            is_complete().alias("complete"),
            expr(answers_expr).alias("answers"),
        )

    def complete(self, categories: Sequence[Attribute] = ()) -> DataFrame:
        """Return the complete rows used by profiles. Incomplete rows are dropped entirely."""
        return self.rows(categories).where("complete")

    def locate(self, rows: DataFrame) -> DataFrame:
        """Resolve each row's ``key`` to a ``geoid``, returning one row per matching city."""
        if self.places is None:
            return rows
        return rows.join(self.places, NAME_JOIN_KEY).select(
            "geoid", *rows.drop(*NAME_JOIN_KEY).columns
        )


def is_complete() -> Column:
    """Check that a household's required attributes (those without a default) are all non-null."""
    return all_not_null(REQUIRED_ATTRIBUTES)


def get_categorical_attributes(columns: Iterable[str]) -> tuple[Attribute, ...]:
    """Return the string attributes of a household table, sorted by name in code point order."""
    string_attrs = (
        attr for attr in resolve_attributes(columns) if attr.type == "string"
    )
    return tuple(sorted(string_attrs, key=lambda attr: attr.name))


def match_households(
    cities: DataFrame, raw: DataFrame, rules: Rules = DEFAULT_RULES
) -> Households:
    """Clean households and attach a lookup to all profiled cities with the same name and state."""
    cleaned_cols = {
        attr.name: _clean_attribute(attr)
        for attr in CORE_ATTRIBUTES
        if attr.rename or attr.typo or attr.type != "string"
    }
    cleaned = raw.withColumns(
        {**cleaned_cols, "name": normalize_city_name(rules.household_name_repairs)}
    )
    # Household rows are many times larger once read from a shuffle, so avoid buffering for a sort.
    places = measured(
        _filter_profiled_cities(cities, rules).select("*", normalize_city_name()),
        shuffled="shuffle_hash",
    )
    return Households(cleaned, get_categorical_attributes(raw.columns), places)


def household_records(
    cities: DataFrame, raw: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the analyst extract, with one column per attribute and defaults filled in.

    A city without households gets a single row with all household columns null.
    """
    households = match_households(cities, raw, rules)
    columns = {attr.name: attr.name for attr in resolve_attributes(raw.columns)}
    for slot, attr in enumerate(households.categories):
        answer_expr = f"coalesce(get(answers, {slot}), {sql_literal(attr.default)})"
        columns[attr.name] = f"{answer_expr} AS {sql_name(attr.name)}"
    matched = households.rows(households.categories).join(
        households.places, NAME_JOIN_KEY
    )
    if has_fewer_partitions_than_cores(raw):
        # Writing hundreds of columns costs far more than repartitioning a small table.
        matched = matched.repartition(
            raw.sparkSession.sparkContext.defaultParallelism, "geoid"
        )
    records = matched.selectExpr(*CITY_COLUMNS, "household_id", *columns.values())

    # Add empty cities separately: an outer join would put all of a large city's rows in one task.
    names = raw.select(
        normalize_city_name(rules.household_name_repairs), "state"
    ).distinct()
    matched_cities = get_city_join_keys(_filter_profiled_cities(cities, rules)).join(
        names, NAME_JOIN_KEY, "left_semi"
    )
    empty_cities = cities.join(matched_cities, "geoid", "left_anti")
    return records.unionByName(empty_cities, allowMissingColumns=True)


def completeness_metrics(complete: Column) -> list[Column]:
    """Return aggregates for the household count, complete count and share dropped as incomplete."""
    n_total = count("household_id")
    n_complete = count_if(complete)
    drop_rate = safe_ratio(n_total - n_complete, n_total)
    return [
        n_total.alias("households"),
        n_complete.alias("complete"),
        drop_rate.alias("share_dropped"),
    ]


def household_totals(households: Households) -> DataFrame:
    """Compute per-city ``completeness_metrics`` and means over complete households in one pass."""
    complete = col("complete")
    means = [avg(when(complete, col(name))).alias(name) for name in NUMERIC_ATTRIBUTES]
    totals = (
        households.rows()
        .groupBy(households.key)
        .agg(*completeness_metrics(complete), *means)
    )
    return households.locate(totals)


def compute_overall_completeness(totals: DataFrame) -> dict[str, float]:
    """Roll up ``household_totals`` into completeness metrics across all cities."""
    n_total, n_complete = totals.agg(total("households"), total("complete")).first()
    drop_rate = (n_total - n_complete) / n_total if n_total else 0.0
    return {"households": n_total, "complete": n_complete, "share_dropped": drop_rate}


def compute_household_completeness(
    cities: DataFrame, households: Households
) -> DataFrame:
    """Report, for every city, how many households are dropped for missing attributes."""
    counts = household_totals(households).drop(*NUMERIC_ATTRIBUTES)
    return cities.select("geoid").join(counts, "geoid", "left").fillna(0)


def compute_household_means(households: Households) -> DataFrame:
    """Compute the complete household count and the mean of each numeric attribute per city."""
    totals = household_totals(households).where("complete > 0")
    return totals.selectExpr("geoid", "complete AS households", *NUMERIC_ATTRIBUTES)


def _filter_profiled_cities(cities: DataFrame, rules: Rules) -> DataFrame:
    if rules.household_geoids is None:
        return cities
    return cities.where(col("geoid").isin(*rules.household_geoids))


def _clean_attribute(attribute: Attribute) -> Column:
    value = col(attribute.source)
    if attribute.type == "string":
        return F.replace(value, *map(lit, attribute.typo)) if attribute.typo else value
    number = whole(value) if attribute.type == "double" else value
    return (
        number
        if attribute.default is None
        else coalesce(number, lit(attribute.default))
    )
