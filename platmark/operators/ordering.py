"""Running totals and ranks over groups of any size.

A window function sorts each group in a single task. These operators instead range-partition the
data, compute running totals within each partition, and offset them by the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, spark_partition_id

from platmark.operators.joins import join_null_safe
from platmark.runtime import materialize, create_local_dataframe


def with_preceding_weight(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add ``preceding``, the sum of the integer weights of all earlier rows in the group.

    ``order_by`` must be unique within each group.
    """
    partitioned = _partition_by_range(df, group_cols, order_by)
    offsets = _compute_range_offsets(partitioned, group_cols, weight)
    return _apply_range_offsets(
        partitioned, offsets, group_cols, order_by, weight
    ).select(*df.columns, "preceding")


def find_weighted_median_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Return each group's weighted median row, or both rows if the median falls between two.

    Only the one or two range partitions that contain these rows are sorted.
    """
    midpoint = col("_total") / 2
    start = col("_start")
    preceding = col("preceding")
    partitioned = _partition_by_range(df, group_cols, order_by)
    median_offsets = _compute_range_offsets(partitioned, group_cols, weight).where(
        midpoint.between(start, start + col("_size"))
    )
    running_totals = _apply_range_offsets(
        partitioned, median_offsets, group_cols, order_by, weight
    )
    return running_totals.where(midpoint.between(preceding, preceding + weight)).select(
        *df.columns
    )


def with_rank(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a larger ``value_col``.

    Ties are pre-aggregated, so a heavily skewed value is sorted as a single row. ``df`` is read
    twice and should be materialized or cheap to recompute.
    """
    value_counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("_ties"))
    ranks = with_preceding_weight(
        value_counts, group_cols, [desc(value_col)], col("_ties")
    ).select(*group_cols, value_col, (col("preceding") + 1).alias("rank"))
    return join_null_safe(df, ranks, [*group_cols, value_col], "inner")


def _partition_by_range(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Every job resamples the range boundaries, so materialize to keep partition IDs stable.
    partitioned = df.repartitionByRange(*group_cols, *order_by)
    return materialize(partitioned.withColumn("_range", spark_partition_id()))


def _compute_range_offsets(
    partitioned: DataFrame, group_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Compute each range's start offset and size, with at most one row per group and partition."""
    sizes = partitioned.groupBy(*group_cols, "_range").agg(F.sum(weight).alias("_size"))
    if group_cols:
        start = _exclusive_running_sum(col("_size"), group_cols, ["_range"])
        total = F.sum("_size").over(Window.partitionBy(*group_cols))
        return sizes.withColumns({"_start": start, "_total": total})
    size_rows = sorted(sizes.collect())
    *starts, total = accumulate((size for _, size in size_rows), initial=0)
    offset_rows = [(*row, start, total) for row, start in zip(size_rows, starts)]
    schema = "_range int, _size long, _start long, _total long"
    return create_local_dataframe(partitioned.sparkSession, offset_rows, schema)


def _apply_range_offsets(
    partitioned: DataFrame,
    offsets: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    keys = [*group_cols, "_range"]
    preceding = col("_start") + _exclusive_running_sum(weight, keys, order_by)
    return join_null_safe(partitioned, offsets, keys, "inner").withColumn(
        "preceding", preceding
    )


def _exclusive_running_sum(
    weight: Column, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight).over(window), lit(0))
