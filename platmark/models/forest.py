"""Random forest regression with unpruned trees and out-of-bag (OOB) scoring.

MLlib's random forest does not expose its bootstrap samples, so it cannot be scored out of bag.
Here a row's weight in each tree is derived from its key (Oza and Russell's Poisson bootstrap,
2001), and ``growth`` builds the trees. The depth limit bounds the model size regardless of data
volume, so the forest can be broadcast and scoring needs no shuffle.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, try_divide, when, xxhash64

from platmark.functions.columns import assemble_features
from platmark.functions.statistics import r2
from platmark.models import trees
from platmark.models.binning import BINS, assign_bins, fit_grid
from platmark.models.blocks import matrix, unpack_records
from platmark.models.cuts import SplitRule
from platmark.models.growth import grow_trees
from platmark.runtime import cached

# The feature count is divided by this value to get the number of candidates per split.
SPLIT_FEATURES = {"all": 1, "third": 3}

# Cap rows per task: even with few features, each needs on the order of 100 bytes of working memory.
_MAX_TASK_ROWS = 2**20


@dataclass(frozen=True)
class ForestSettings:
    """Forest training settings. Neither these nor the split rules depend on the row count."""

    trees: int = 200
    seed: int = 100
    # Maximum splits from root to leaf. At 28 bytes per node, 200 such trees never exceed 46 MB.
    max_depth: int = 12
    split_features: str = "all"
    # Feature values held per task, at one byte each. Affects the execution plan, not the trees.
    task_cells: int = 2**27

    def __post_init__(self):
        if not 1 <= self.max_depth < 30 or self.split_features not in SPLIT_FEATURES:
            raise ValueError(
                f"a forest needs a depth of 1 to 29, and one of {[*SPLIT_FEATURES]}"
            )


DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class Forest:
    """A fitted forest, keyed by tree ID. With no training rows it is empty and predicts null."""

    features: tuple[str, ...]
    key: str
    seed: int
    members: Mapping[int, np.ndarray]

    def used_features(self) -> set[str]:
        """Return the features used in at least one split."""
        slots = {
            slot
            for tree in self.members.values()
            for slot in np.unique(tree["feature"])
        }
        return {self.features[slot] for slot in slots - {trees.LEAF}}

    def pruned(self, depth: int) -> Forest:
        """Return the forest pruned to ``depth``, as if refitted with the same rows and seed."""
        members = {
            tree_id: trees.pruned(tree, depth) for tree_id, tree in self.members.items()
        }
        return replace(self, members=members)

    def predict(self, table: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and ``predicted``, the mean prediction across trees."""
        return self._score(table, keep_cols, out_of_bag=False).select(
            *keep_cols, "predicted"
        )

    def score(self, table: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return the output of ``predict`` plus OOB columns, which apply only to training rows.

        ``oob_trees`` counts the trees whose bootstrap sample excludes the row, and
        ``oob_predicted`` is their mean prediction.
        """
        return self._score(table, keep_cols, out_of_bag=True)

    def _score(
        self, table: DataFrame, keep_cols: Sequence[str], out_of_bag: bool
    ) -> DataFrame:
        broadcast_trees = self._shipped

        def sum_predictions(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_hashes = batch["draw"].to_numpy()
                features = matrix(batch["features"])
                total, oob_total, oob_trees = np.zeros((3, len(batch)))
                for tree_id, tree in broadcast_trees.value.items():
                    predicted = tree["value"][trees.route(tree, features)]
                    total += predicted
                    if out_of_bag:
                        is_oob = trees.bootstrap_weights(row_hashes, tree_id) == 0
                        oob_total += predicted * is_oob
                        oob_trees += is_oob
                totals = {
                    "total": total,
                    "oob_total": oob_total,
                    "oob_trees": oob_trees,
                }
                yield pa.record_batch(
                    {name: batch[name] for name in keep_cols} | totals
                )

        assembled_df = assemble_features(
            table, self.features, list(dict.fromkeys([*keep_cols, self.key]))
        )
        total_cols = (
            lit(0.0).alias(name) for name in ("total", "oob_total", "oob_trees")
        )
        return (
            assembled_df.withColumn("draw", _draw(self.key, self.seed))
            .mapInArrow(
                sum_predictions, assembled_df.select(*keep_cols, *total_cols).schema
            )
            .select(
                *keep_cols,
                try_divide("total", lit(len(self.members))).alias("predicted"),
                col("oob_trees").cast("int"),
                try_divide("oob_total", "oob_trees").alias("oob_predicted"),
            )
        )

    def examples(self, table: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and binned ``features``.

        Each value is encoded in one byte as the number of split thresholds it exceeds.
        """
        thresholds = self._thresholds()

        def bin_features(features: pa.Array) -> pa.Array:
            return pa.array(
                map(bytes, assign_bins(thresholds, matrix(features))), pa.binary()
            )

        assembled_df = assemble_features(table, self.features, keep_cols)
        return assembled_df.withColumn(
            "features", arrow_udf(bin_features, "binary")("features")
        )

    def swap_losses(self, pairs_df: DataFrame) -> DataFrame:
        """Return the squared error increase from replacing each feature with its donor value."""
        broadcast_trees = self._shipped
        thresholds = self._thresholds()

        def bin_thresholds(tree: np.ndarray) -> np.ndarray:
            binned = tree.copy()
            is_lower = thresholds[tree["feature"]] < tree["threshold"][:, None]
            binned["threshold"] = is_lower.sum(axis=1)
            return binned

        def compute_losses(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            binned_trees = [
                bin_thresholds(tree) for tree in broadcast_trees.value.values()
            ]
            for batch in batches:
                arrays = [
                    unpack_records(batch[name], np.uint8)
                    for name in ("features", "donor")
                ]
                value_pairs = np.stack(arrays, axis=1).reshape(len(batch), -1, 2)
                total = np.zeros(len(batch))
                total_delta = np.zeros(len(arrays[0]))
                for tree in binned_trees:
                    predicted, flat_indices, tree_deltas = trees.swap_effects(
                        tree, value_pairs
                    )
                    total += predicted
                    np.add.at(total_delta, flat_indices, tree_deltas)
                error = total / len(binned_trees) - batch["label"].to_numpy()
                delta = total_delta.reshape(len(batch), -1) / len(binned_trees)
                loss = (delta * (2 * error[:, None] + delta)).sum(axis=0)
                yield pa.record_batch({"slot": np.arange(len(loss)), "loss": loss})

        examples_df = pairs_df.select("label", "features", "donor")
        return examples_df.mapInArrow(compute_losses, "slot long, loss double")

    @cached_property
    def _shipped(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(dict(self.members))

    def _thresholds(self) -> np.ndarray:
        """Return each feature's distinct split thresholds, sorted and padded with infinity."""
        nodes = np.concatenate([np.zeros(0, trees.NODE_DTYPE), *self.members.values()])
        splits = pa.table(
            {name: nodes[name].copy() for name in ("feature", "threshold")}
        )
        thresholds = np.full((len(self.features), BINS), np.inf)
        for row in (
            splits.group_by("feature")
            .aggregate([("threshold", "distinct")])
            .to_pylist()
        ):
            if row["feature"] != trees.LEAF:
                feature_thresholds = sorted(row["threshold_distinct"])
                thresholds[row["feature"], : len(feature_thresholds)] = (
                    feature_thresholds
                )
        return thresholds


def fit_forest(
    table: DataFrame,
    features: Sequence[str],
    key: str,
    label: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> Forest:
    """Fit a forest on rows with no nulls and a unique ``key``. A missing feature raises an error.

    Randomness is derived from keys and feature names, so row and feature order do not matter.
    When all features are split candidates, dropping an unused one leaves the forest unchanged.
    """
    if not features:
        raise ValueError("a forest needs at least one feature")
    examples_df = assemble_features(table, features, [key, label]).select(
        _draw(key, settings.seed).alias("draw"),
        col(label).cast("double").alias("label"),
        "features",
    )
    rule = SplitRule(
        np.array([zlib.crc32(f"{settings.seed}:{name}".encode()) for name in features]),
        math.ceil(len(features) / SPLIT_FEATURES[settings.split_features]),
        settings.max_depth,
    )
    rows_per_task = min(max(settings.task_cells // len(features), 1), _MAX_TASK_ROWS)
    with cached(examples_df):
        grid = fit_grid(examples_df)
        members = (
            grow_trees(examples_df, grid, rule, settings.trees, rows_per_task)
            if grid
            else {}
        )
    return Forest(tuple(features), key, settings.seed, members)


def oob_r2(actual: Column) -> Column:
    """Return an R2 aggregate over the ``Forest.score`` rows that have an OOB prediction."""
    return r2(when(col("oob_trees") > 0, actual), col("oob_predicted"))


def _draw(key: str, seed: int) -> Column:
    return xxhash64(lit("bootstrap"), lit(seed), key)
