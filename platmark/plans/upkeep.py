"""Jobs that incrementally update stored sales, counts and prices as new files and batches arrive.

Corrections can affect sales of any age, so they are not written to the large ``sales`` table.
They are appended to the small ``sales_deliveries`` table, which takes precedence (merge-on-read).
Prices are partitioned by year, and each batch overwrites only the affected partitions. Every
merge commits atomically, so an interrupted merge leaves the previous version readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, year

from platmark.operators import corrections, prices
from platmark.operators.joins import join_null_safe, allow_skew_join
from platmark.operators.sales import (
    sum_counts_by_alias,
    filter_by_min_sales,
    spelling_counts,
)
from platmark.rules import DEFAULT_RULES, Rules
from platmark.runtime import materialize, run_concurrently
from platmark.sources import deliveries
from platmark.sources.store import StoredTable, Workspace, compute_fingerprint


def ingest_deliveries(files_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Parse the files, writing valid records to ``delivered_sales`` and the rest to ``rejected_sales``."""
    parsed_df = materialize(deliveries.parse_deliveries(files_df))
    valid_df, _ = run_concurrently(
        workspace.spark,
        lambda: workspace["delivered_sales"].replace(
            deliveries.good_records(parsed_df)
        ),
        lambda: _quarantine_records(parsed_df, workspace),
    )
    return valid_df


def initialize_sales_table(sales: DataFrame, workspace: Workspace) -> None:
    """Overwrite the stored sales with a full export and clear any merged deliveries."""
    _reset_sales_tables(corrections.export_to_sales_rows(sales), workspace)


def merge_deliveries(files_df: DataFrame, workspace: Workspace) -> None:
    """Merge delivered files into the stored sales; malformed records go to ``rejected_sales``.

    Only the delivered files are read and only their records are written. The merge is idempotent
    and order-independent: a replayed or late file never overrides newer records.
    """
    parsed_df = materialize(deliveries.parse_deliveries(files_df))
    valid_df = deliveries.good_records(parsed_df).select(
        workspace["sales"].read().columns
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace["sales_deliveries"].append(
            valid_df, compact=corrections.newest_records
        ),
        lambda: _quarantine_records(parsed_df, workspace),
    )


def compact_deliveries(workspace: Workspace) -> None:
    """Compact the deliveries into ``sales``. Run periodically; query results are unaffected."""
    _reset_sales_tables(
        corrections.merge_sales(*_load_sales_and_deliveries(workspace)), workspace
    )


def load_current_sales(workspace: Workspace) -> DataFrame:
    """Load the sales with all deliveries applied, using the export's columns."""
    merged_df = corrections.merge_sales(*_load_sales_and_deliveries(workspace))
    return merged_df.select(*deliveries.SALE_COLUMNS)


def initialize_sales_target(
    aliases_df: DataFrame, workspace: Workspace, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute and write ``sales_target`` from the stored sales."""
    return workspace["sales_target"].replace(
        _compute_current_target(aliases_df, workspace, rules)
    )


def refresh_sales_target(
    aliases_df: DataFrame, workspace: Workspace, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Incrementally refresh ``sales_target`` from the current sales; write and return the changes.

    Only sales affected by deliveries are recounted: old versions are subtracted and new ones added.
    """
    table = workspace["sales_target"]
    previous_df = table.read()
    current_df = _compute_current_target(aliases_df, workspace, rules)
    changes_df = workspace["sales_target_changes"].replace(
        corrections.diff_targets(previous_df, current_df)
    )
    table.replace(corrections.apply_target_changes(previous_df, changes_df))
    return changes_df


def upsert_prices(batch_df: DataFrame, workspace: Workspace) -> None:
    """Upsert a price feed batch into ``prices``, creating the table if it does not exist.

    Each price retains its load timestamp, so batches can be replayed or arrive out of order. Rows
    missing a location or date go to ``rejected_prices``.
    """
    table = workspace["prices"]
    partition = year("reportdate")

    def merge_batch() -> None:
        reports_df = prices.clean_price_reports(batch_df)
        if table.latest():
            reports_df = reports_df.unionByName(
                table.read(_collect_affected_partitions(reports_df, partition))
            )
        table.replace_partitions(prices.get_latest_prices(reports_df), partition)

    invalid_df = prices.find_invalid_reports(batch_df)
    run_concurrently(
        workspace.spark,
        merge_batch,
        lambda: _append_new_rows(workspace["rejected_prices"], invalid_df),
    )


def load_current_prices(workspace: Workspace) -> DataFrame:
    """Load the latest price for each location and report date."""
    return workspace["prices"].read().drop("loaded_at")


def _reset_sales_tables(sales: DataFrame, workspace: Workspace) -> None:
    stored_df = workspace["sales"].replace(sales)
    if workspace["sales_deliveries"].latest():
        workspace["sales_deliveries"].replace(stored_df.limit(0))


def _load_sales_and_deliveries(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    sales = workspace["sales"].read()
    deliveries_table = workspace["sales_deliveries"]
    return sales, (
        deliveries_table.read() if deliveries_table.latest() else sales.limit(0)
    )


def _compute_current_target(
    aliases_df: DataFrame, workspace: Workspace, rules: Rules
) -> DataFrame:
    """Compute the sales target by applying delivery deltas to the stored base counts.

    ``sales`` is counted once per table version and rule set, before the minimum sales filter.
    """
    sales, deliveries_df = _load_sales_and_deliveries(workspace)
    counts_table = workspace["sales_by_spelling"]
    cache_key = {
        "sales_version": workspace["sales"].latest().number,
        "rules": compute_fingerprint(rules),
    }
    if not counts_table.latest() or counts_table.report != cache_key:
        counts_table.replace(spelling_counts(sales, rules), cache_key)
    old_counts_df, new_counts_df = (
        spelling_counts(df, rules)
        for df in corrections.get_affected_sales(sales, deliveries_df)
    )
    signed_counts_df = (
        counts_table.read()
        .union(new_counts_df)
        .union(old_counts_df.withColumn("sales", -col("sales")))
    )
    return filter_by_min_sales(
        sum_counts_by_alias(signed_counts_df, aliases_df).where("sales > 0"), rules
    )


def _collect_affected_partitions(rows: DataFrame, partition: Column) -> list[int]:
    return [value for (value,) in rows.select(partition).distinct().collect()]


def _quarantine_records(parsed_df: DataFrame, workspace: Workspace) -> None:
    _append_new_rows(
        workspace["rejected_sales"], deliveries.rejected_records(parsed_df)
    )


def _append_new_rows(table: StoredTable, rows: DataFrame) -> None:
    """Append only rows not already in the table, so that replays are idempotent."""
    if table.latest():
        existing_df = allow_skew_join(table.read().distinct())
        rows = join_null_safe(rows, existing_df, rows.columns, "left_anti")
    table.append(rows)
