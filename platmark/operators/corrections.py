"""Merge incoming sales and corrections into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from platmark.operators.aliases import CITY_KEY
from platmark.operators.joins import allow_skew_join


def export_to_sales_rows(sales: DataFrame) -> DataFrame:
    """Add null file metadata to exported sales, so that any delivery supersedes them."""
    return sales.withColumns(
        {
            "file_id": lit(None).cast("bigint"),
            "delivered_at": lit(None).cast("timestamp"),
        }
    )


def newest_records(records: DataFrame) -> DataFrame:
    """Return each sale's distinct records from the latest file that contains it."""
    latest_id = F.max(struct("delivered_at", "file_id"))["file_id"]
    latest_files = allow_skew_join(
        records.groupBy("sale_id").agg(latest_id.alias("file_id"))
    )
    return (
        records.distinct()
        .join(latest_files, ["sale_id", "file_id"])
        .select(records.columns)
    )


def get_affected_sales(
    existing: DataFrame, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows before and after the merge, for only the sales in ``records``.

    Existing rows retain their file metadata and are ranked with the new records, so merging files
    is idempotent and order-independent.
    """
    before = existing.join(_distinct_sale_ids(records), "sale_id", "left_semi")
    return before, newest_records(
        before.where(col("file_id").isNotNull()).unionByName(records)
    )


def merge_sales(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert a delivery into the sales table, taking all of a sale's rows from its latest file.

    Sales absent from ``records`` are left unchanged, including any duplicates.
    """
    unaffected = existing.join(_distinct_sale_ids(records), "sale_id", "left_anti")
    return unaffected.unionByName(get_affected_sales(existing, records)[1])


def diff_targets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return cities whose label was ``added``, ``removed`` or ``changed`` between two targets."""
    old = col("sales_before")
    new = col("sales_after")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        before.withColumnRenamed("sales", "sales_before")
        .join(after.withColumnRenamed("sales", "sales_after"), CITY_KEY, "full")
        .where(~old.eqNullSafe(new))
        .withColumn("change", change_type)
    )


def apply_target_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes from ``diff_targets`` to the target."""
    upserts = changes.where(col("change") != "removed").select(
        *CITY_KEY, col("sales_after").alias("sales")
    )
    return target.join(changes, CITY_KEY, "left_anti").unionByName(upserts)


def _distinct_sale_ids(records: DataFrame) -> DataFrame:
    return allow_skew_join(records.select("sale_id").distinct())
