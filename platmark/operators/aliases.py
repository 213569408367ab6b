"""Manually maintained lookup that maps alternate spellings and satellite towns to a nearby city.

Keys are matched exactly. An alias applies only if the key's rows agree on a single target, so
duplicate rows never duplicate a sale in the join and conflicting entries are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from platmark.operators.joins import allow_skew_join

CITY_KEY = ["city", "state"]


def summarize_alias_keys(aliases_df: DataFrame) -> DataFrame:
    """Return one row per key with its entry count, resolved alias and conflict flag."""
    min_alias = F.min("city_alt")
    max_alias = F.max("city_alt")
    return (
        aliases_df.where(col("city").isNotNull() & col("state").isNotNull())
        .groupBy(*CITY_KEY)
        .agg(
            count("*").alias("entries"),
            when(min_alias == max_alias, min_alias).alias("city_alt"),
            (~min_alias.eqNullSafe(max_alias)).alias("conflicting"),
        )
    )


def get_usable_aliases(aliases_df: DataFrame) -> DataFrame:
    """Return one row per key that resolves to a single alias."""
    return (
        summarize_alias_keys(aliases_df)
        .where(col("city_alt").isNotNull())
        .select(*CITY_KEY, "city_alt")
    )


def find_conflicting_aliases(aliases_df: DataFrame) -> DataFrame:
    """Return the keys that are ignored because their entries map to different cities."""
    return (
        summarize_alias_keys(aliases_df)
        .where("conflicting")
        .select(*CITY_KEY, "entries")
    )


def apply_aliases(df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Replace ``city`` with its alias (non-recursively), adding ``source_city`` and ``aliased``."""
    column_updates = {
        "source_city": col("city"),
        "city": coalesce("city_alt", "city"),
        "aliased": col("city_alt").isNotNull(),
    }
    lookup_df = allow_skew_join(get_usable_aliases(aliases_df))
    return (
        df.join(lookup_df, CITY_KEY, "left")
        .withColumns(column_updates)
        .drop("city_alt")
    )


def check_aliases(aliases_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Extend ``summarize_alias_keys`` with flags for chained aliases and non-study targets."""
    join_keys = ["city_alt", "state"]
    changes_city = col("city_alt") != col("city")
    remapped_df = allow_skew_join(get_usable_aliases(aliases_df).where(changes_city))
    known_df = allow_skew_join(cities_df.select(*CITY_KEY).distinct())
    return (
        summarize_alias_keys(aliases_df)
        .join(
            remapped_df.selectExpr("city AS city_alt", "state", "true AS onward"),
            join_keys,
            "left",
        )
        .join(
            known_df.selectExpr("city AS city_alt", "state", "true AS known"),
            join_keys,
            "left",
        )
        .select(
            *CITY_KEY,
            "entries",
            "city_alt",
            "conflicting",
            (col("onward").isNotNull() & changes_city).alias("chained"),
            (col("city_alt").isNotNull() & col("known").isNull()).alias(
                "unknown_target"
            ),
        )
    )
