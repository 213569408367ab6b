"""Competition features: new-home permit counts and large builders' market share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, year

from platmark.functions.numbers import safe_ratio
from platmark.operators.joins import measured
from platmark.operators.ordering import with_rank
from platmark.rules import DEFAULT_RULES, Rules
from platmark.runtime import materialize

PERMIT_COUNTS = ("totalpermits", "prodbuilderpermits")
PERMIT_FEATURES = ("percprodbuilder", *PERMIT_COUNTS)


def permit_profile(
    cities: DataFrame,
    permits: DataFrame,
    large_builders: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute permit counts and large-builder share per city with new-home permits in the period.

    The feed is not deduplicated, so a redelivered permit is counted again.
    """
    return _aggregate_permits(
        cities, _filter_permits_in_period(permits, rules), large_builders
    ).select("geoid", *PERMIT_FEATURES)


def build_yearly_permit_profile(
    cities: DataFrame,
    permits: DataFrame,
    large_builders: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the permit profile per city and calendar year, across all years."""
    dated_permits = _filter_new_home_permits(permits, rules).where(
        col("permitdate").isNotNull()
    )
    return _aggregate_permits(
        cities,
        dated_permits.withColumn("year", year("permitdate")),
        large_builders,
        "year",
    )


def rank_builders(
    cities: DataFrame,
    permits: DataFrame,
    large_builders: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return permit count, city count, share, rank and large-builder flag per raw builder name."""
    builder_counts = materialize(
        _filter_permits_in_period(permits, rules)
        .groupBy("builder", "geoid")
        .agg(count("*").alias("permits"))
        .join(cities.select("geoid"), "geoid")
        .groupBy("builder")
        .agg(F.sum("permits").alias("totalpermits"), count("*").alias("cities"))
    )
    share = col("totalpermits") / builder_counts.select(F.sum("totalpermits")).scalar()
    ranked = with_rank(builder_counts.where(col("builder").isNotNull()), "totalpermits")
    return _with_large_builder_flag(ranked, large_builders).select(
        "builder", "totalpermits", "cities", share.alias("share"), "rank", "listed"
    )


def with_builder_share(counts: DataFrame) -> DataFrame:
    """Add ``percprodbuilder`` to permit counts, defaulting to 0 when there are no permits."""
    share = safe_ratio(col("prodbuilderpermits"), col("totalpermits"))
    return counts.withColumn("percprodbuilder", share)


def _filter_new_home_permits(permits: DataFrame, rules: Rules) -> DataFrame:
    return permits.where(
        col("state").isin(*rules.states)
        & (col("permitstatus") == rules.permit_status)
        & (col("class") == rules.permit_class)
        & (col("type") == rules.permit_type)
    ).select(col("city_geoid").alias("geoid"), "builder", "permitdate")


def _filter_permits_in_period(permits: DataFrame, rules: Rules) -> DataFrame:
    in_period = col("permitdate").between(rules.permits_from, rules.permits_to)
    return _filter_new_home_permits(permits, rules).where(in_period)


def _with_large_builder_flag(df: DataFrame, large_builders: DataFrame) -> DataFrame:
    """Add ``listed``: whether the builder name has an exact match in ``large_builders``."""
    builder_lookup = large_builders.select(
        "builder", lit(True).alias("listed")
    ).distinct()
    return df.join(measured(builder_lookup), "builder", "left").fillna(
        {"listed": False}
    )


def _aggregate_permits(
    cities: DataFrame, permits: DataFrame, large_builders: DataFrame, *group_cols: str
) -> DataFrame:
    counts = (
        _with_large_builder_flag(permits, large_builders)
        .groupBy("geoid", *group_cols)
        .agg(
            count("*").alias("totalpermits"),
            count_if("listed").alias("prodbuilderpermits"),
        )
    )
    return with_builder_share(counts.join(cities.select("geoid"), "geoid"))
