"""Exact per-group medians that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, count, median, posexplode, when

from platmark.operators.joins import join_null_safe
from platmark.operators.ordering import find_weighted_median_rows
from platmark.runtime import create_local_dataframe

# Spark's median buffers a whole group in one task, so only use it for groups up to this size.
MAX_GROUP_ROWS = 25_000

# Maximum number of large-group keys to broadcast.
MAX_LISTED_GROUPS = 100_000


def aggregate_with_medians(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    extra_aggs: Sequence[Column],
    max_group_rows: int = MAX_GROUP_ROWS,
    max_listed_groups: int = MAX_LISTED_GROUPS,
) -> DataFrame:
    """Compute ``extra_aggs`` and each measure's median per group, keeping the measure names.

    Nulls are ignored, and an even count gives the mean of the two middle values. A count job runs
    eagerly to detect large groups, whose medians are then computed with a distributed sort.
    """
    group_stats = rows.groupBy(*keys).agg(count("*").alias("_rows"), *extra_aggs)
    large_groups = group_stats.where(col("_rows") > max_group_rows).drop("_rows")
    collected_groups = large_groups.take(max_listed_groups + 1)
    if not collected_groups:
        return _aggregate_small_groups(rows, keys, measures, extra_aggs)
    if len(collected_groups) > max_listed_groups:
        medians = _compute_distributed_medians(rows, keys, measures)
        return join_null_safe(group_stats.drop("_rows"), medians, keys, "left")

    large_stats = create_local_dataframe(
        rows.sparkSession, collected_groups, large_groups.schema
    )
    large_keys = broadcast(large_stats.select(*keys))
    medians = _compute_distributed_medians(
        join_null_safe(rows, large_keys, keys, "left_semi"), keys, measures
    )
    small_stats = _aggregate_small_groups(
        join_null_safe(rows, large_keys, keys, "left_anti"), keys, measures, extra_aggs
    )
    return small_stats.unionByName(join_null_safe(large_stats, medians, keys, "left"))


def _aggregate_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    """Compute all aggregates for groups small enough to fit in a single task."""
    # Repartition first: partial medians buffer every value and cost more to shuffle than raw rows.
    grouped = rows.repartition(*keys).groupBy(*keys)
    return grouped.agg(*extra_aggs, *(median(name).alias(name) for name in measures))


def _compute_distributed_medians(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute medians for groups of any size, omitting groups whose measures are all null."""
    value_counts = (
        rows.select(*keys, posexplode(array(*measures)).alias("_measure", "_value"))
        .where(col("_value").isNotNull())
        .groupBy(*keys, "_measure", "_value")
        .agg(count("*").alias("_copies"))
    )
    median_rows = find_weighted_median_rows(
        value_counts, [*keys, "_measure"], ["_value"], col("_copies")
    )
    return median_rows.groupBy(*keys).agg(
        *(
            median(when(col("_measure") == position, col("_value"))).alias(name)
            for position, name in enumerate(measures)
        )
    )
