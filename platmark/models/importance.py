"""Permutation importance: the decrease in R2 when one feature's values are permuted across rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    lead,
    lit,
    pmod,
    var_pop,
    when,
    xxhash64,
)

from platmark.functions.statistics import varies

REPEATS = 10
RANKING_SCHEMA = "feature string, importance double, rank int"

# Average rows per ring, a random bucket within which feature values are cyclically shifted.
_RING_ROWS = 256
_RINGS_PER_TASK = 256


class SupportsPermutationImportance(Protocol):
    """A model that can compute the loss from substituting another row's feature value."""

    features: tuple[str, ...]

    def examples(self, table: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and ``features`` in the most compact encoding the model accepts."""

    def swap_losses(self, pairs_df: DataFrame) -> DataFrame:
        """Map ``(label, features, donor)`` rows to ``(slot, loss)`` rows to be summed per slot.

        The loss is the change in squared error, so an unused feature scores exactly 0.
        """


class RankedFeature(NamedTuple):
    """A feature's rank by descending importance, with ties broken by name."""

    feature: str
    importance: float
    rank: int


def permutation_importance(
    model: SupportsPermutationImportance,
    table: DataFrame,
    key: str,
    label: str,
    seed: int,
    repeats: int = REPEATS,
) -> list[RankedFeature]:
    """Rank the model's features by importance on ``table``, averaged over seeded permutations."""
    variance_expr = when(varies(col(label)), var_pop(label))
    num_rows, variance = table.agg(count("*"), variance_expr).first()
    importances = dict.fromkeys(model.features, 0.0)
    if variance:
        examples_df = model.examples(table, [key, label]).toDF(
            "key", "label", "features"
        )
        losses_df = model.swap_losses(
            with_permuted_features(examples_df, num_rows, seed, repeats)
        )
        for slot, loss in losses_df.groupBy("slot").agg(F.sum("loss")).collect():
            importances[model.features[slot]] = loss / (repeats * num_rows * variance)
    return rank_features(importances)


def with_permuted_features(
    examples_df: DataFrame, num_rows: int, seed: int, repeats: int
) -> DataFrame:
    """Return each row once per ``repeat``, with another row's ``features`` in the ``donor`` column.

    Each repeat hashes the rows into new random buckets (rings) and cyclically shifts the features
    by one row within each. Every row is a donor exactly once and is equally likely to be paired
    with any other, regardless of input partitioning, while each window holds only one ring.
    """
    num_rings = max(1, num_rows // _RING_ROWS)
    row_hash = xxhash64(lit(seed), "repeat", "key")
    bucketed_df = examples_df.withColumn(
        "repeat", explode(lit(list(range(repeats))))
    ).withColumn(
        "ring", col("repeat").cast("long") * num_rings + pmod(row_hash, lit(num_rings))
    )
    # Scoring is CPU-heavy for its data size, so partition rings evenly and avoid coalescing.
    parallelism = examples_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, num_rings * repeats // _RINGS_PER_TASK)
    bucketed_df = bucketed_df.withColumn("task", (col("ring") % num_tasks).cast("int"))
    window = Window.partitionBy("task", "ring").orderBy(row_hash, "key")
    donor = coalesce(lead("features").over(window), first("features").over(window))
    return (
        bucketed_df.repartitionById(num_tasks, "task")
        .withColumn("donor", donor)
        .drop("task", "ring")
    )


def rank_features(importances: Mapping[str, float]) -> list[RankedFeature]:
    """Rank features by descending importance, breaking ties by name."""
    order = sorted(importances, key=lambda name: (-importances[name], name))
    return [
        RankedFeature(name, importances[name], rank)
        for rank, name in enumerate(order, start=1)
    ]
