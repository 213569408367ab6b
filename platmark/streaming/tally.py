"""Incremental count aggregation across micro-batches, with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platmark.sources.store import MAX_PARTS, StoredTable


def _sum_by_keys(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in parts.columns if name not in keys]
    return parts.groupBy(*keys).agg(*sum_exprs).select(*parts.columns)


@dataclass(frozen=True)
class IncrementalCountTable:
    """A stored table of counts grouped by ``keys``. By default, ``add_up`` sums all non-key columns.

    Each batch appends only its partial counts, so its cost does not grow with the table. After
    ``max_parts`` batches the parts are compacted into one, which keeps reads cheap.
    """

    table: StoredTable
    keys: Sequence[str]
    max_parts: int = MAX_PARTS
    add_up: Callable[[DataFrame, Sequence[str]], DataFrame] = _sum_by_keys

    def add(self, counts_df: DataFrame, batch_id: int) -> None:
        """Append a batch's counts idempotently, skipping a batch that an interrupted run committed."""
        latest_version = self.table.latest()
        if latest_version is None or latest_version.report["batch"] < batch_id:
            self.table.append(
                counts_df, {"batch": batch_id}, self.max_parts, self._total
            )

    def read(self) -> DataFrame:
        """Return one row per key, with its counts aggregated over all batches."""
        return self._total(self.table.read())

    def _total(self, parts: DataFrame) -> DataFrame:
        return self.add_up(parts, self.keys)
