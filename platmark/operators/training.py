"""Join the sales label to the city features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from platmark.functions.columns import all_not_null
from platmark.functions.statistics import total
from platmark.operators.aliases import CITY_KEY
from platmark.operators.cities import CITY_COLUMNS, PRESENCE_FEATURES, with_presence
from platmark.operators.market import MARKET_FEATURES
from platmark.operators.permits import PERMIT_COUNTS, with_builder_share
from platmark.rules import DEFAULT_RULES, Rules

KEY = "geoid"
LABEL = "sales"
CITY_FEATURES = (*MARKET_FEATURES, *PRESENCE_FEATURES)


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the columns of a training or enriched table, excluding the key and label."""
    return [name for name in df.columns if name not in (KEY, LABEL)]


def outer_join_target(df: DataFrame, cities: DataFrame, target: DataFrame) -> DataFrame:
    """Full outer join ``df`` to the target on city and state. ``df`` must cover ``cities``.

    Implemented as a left join plus the unmatched target rows, because Spark can neither broadcast
    a full outer join nor split its skewed partitions, and many places may have the same name or a
    null one. The target is read twice, so it should be a persisted table.
    """
    unmatched_target = target.join(
        cities.select(*CITY_KEY).distinct(), CITY_KEY, "left_anti"
    )
    return df.join(target, CITY_KEY, "left").unionByName(
        unmatched_target, allowMissingColumns=True
    )


def match_target(cities: DataFrame, target: DataFrame) -> DataFrame:
    """Reconcile cities with labels, marking each row ``both``, ``city_only`` or ``sales_only``."""
    outcome = when(col(KEY).isNull(), "sales_only").when(
        col(LABEL).isNull(), "city_only"
    )
    joined = outer_join_target(cities, cities, target)
    return joined.select(
        *CITY_COLUMNS, LABEL, outcome.otherwise("both").alias("outcome")
    )


def build_training_candidates(
    summary: DataFrame,
    cities: DataFrame,
    target: DataFrame,
    presence: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add presence flags and labels to a market summary without dropping any rows."""
    return outer_join_target(with_presence(summary, presence, rules), cities, target)


def select_training_rows(candidates: DataFrame) -> DataFrame:
    """Drop incomplete candidates and select the geoid plus the label and features as doubles."""
    return select_feature_rows(candidates, (LABEL, *CITY_FEATURES))


def select_feature_rows(
    cities: DataFrame, columns: Sequence[str] = CITY_FEATURES
) -> DataFrame:
    """Drop cities missing any of ``columns`` and select the geoid plus those columns as doubles."""
    cast_exprs = [f"CAST({name} AS DOUBLE) AS {name}" for name in columns]
    return cities.where(all_not_null((*CITY_COLUMNS, *columns))).selectExpr(
        KEY, *cast_exprs
    )


def row_loss_metrics() -> list[Column]:
    """Return aggregates counting candidate rows after joining, dropping nulls and deduplicating."""
    return [
        total(coalesce("variants", lit(1))).alias("merged_rows"),
        total("complete_variants", _is_complete()).alias("complete_rows"),
        count_if(_is_complete()).alias("cities"),
    ]


def find_unlabelled_markets(
    summary: DataFrame,
    target: DataFrame,
    presence: DataFrame,
    features: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the cities in a market summary with no sales label and no nulls in ``features``."""
    unlabelled = summary.join(target, CITY_KEY, "left_anti")
    return with_presence(unlabelled, presence, rules).where(all_not_null(features))


def build_yearly_activity(
    cities: DataFrame, sales: DataFrame, permits: DataFrame
) -> DataFrame:
    """Combine sales and permit counts for each city and year present in either input."""
    city_sales = sales.join(cities, CITY_KEY).select(KEY, "year", LABEL)
    totals = [total(name).alias(name) for name in (LABEL, *PERMIT_COUNTS)]
    combined = city_sales.unionByName(permits, allowMissingColumns=True)
    return with_builder_share(combined.groupBy(KEY, "year").agg(*totals))


def _is_complete() -> Column:
    return all_not_null((*CITY_COLUMNS, LABEL, *CITY_FEATURES))
