"""Depth-limited MLlib random forest for models that do not need an out-of-bag score.

MLlib passes every row through every tree at each level. With many rows and few features,
``pooled_trees`` trains the same trees from the same samples at much lower cost. The two differ
only on tied splits: rounding error decides in MLlib, while ``pooled_trees`` takes the first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, xxhash64

from platmark.functions.columns import assemble_features
from platmark.models.forest import DEFAULT_FOREST, ForestSettings
from platmark.models.pooled_trees import (
    MAX_DEPTH,
    MAX_FEATURES,
    PooledTrees,
    fit_pooled_trees,
)

# Each task has a fixed cost per tree node, and MLlib caches one weight per row and tree.
_MIN_TASK_ROWS = 500
_MAX_TASK_ROWS = 250_000
_DEFAULT_NUM_TASKS = 8
# Below this row count, the fixed overhead of pre-aggregation outweighs the savings.
_MIN_POOLED_ROWS = 50_000


class LabelRange(NamedTuple):
    """Minimum, mean and maximum of the training labels."""

    lowest: float
    mean: float
    highest: float


@dataclass(frozen=True)
class ShallowForest:
    """A fitted forest. Without training rows there is no model and predictions are null."""

    features: tuple[str, ...]
    model: RandomForestRegressionModel | PooledTrees | None = None
    # The trees predict an offset from the label mean.
    labels: LabelRange | None = None

    def predict(self, table: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``predicted``, the mean prediction across trees."""
        features_df = assemble_features(table, self.features, keep)
        if self.model is None:
            return features_df.select(
                *keep, lit(None).cast("double").alias("predicted")
            )
        label_min, label_mean, label_max = map(lit, self.labels)
        predicted = least(
            greatest(label_mean + col("prediction"), label_min), label_max
        )
        if isinstance(self.model, PooledTrees):
            scored_df = self.model.transform(features_df, keep)
        else:
            scored_df = self.model.transform(_vectorize_features(features_df))
        return scored_df.select(*keep, predicted.alias("predicted"))


def fit_shallow_forest(
    table: DataFrame,
    features: Sequence[str],
    label: str,
    depth: int,
    settings: ForestSettings = DEFAULT_FOREST,
    features_per_split: str = "all",
) -> ShallowForest:
    """Fit bootstrap trees to ``label`` on all of ``table``, which must have no missing values."""
    examples = _vectorize_features(assemble_features(table, features, [label]))
    num_rows, *label_stats = table.agg(
        count("*"), F.min(label), avg(label), F.max(label)
    ).first()
    if not num_rows:
        return ShallowForest(tuple(features))
    label_range = LabelRange(*label_stats)
    # With few rows a bootstrap sample can be empty. Its tree predicts 0, the mean after centering.
    partitioned_df = _repartition_deterministically(
        examples.toDF("label", "features"), num_rows
    )
    centered_df = partitioned_df.withColumn("label", col("label") - label_range.mean)
    supports_pooling = len(features) <= MAX_FEATURES and 0 < depth <= MAX_DEPTH
    if (
        supports_pooling
        and features_per_split == "all"
        and num_rows >= _MIN_POOLED_ROWS
    ):
        array_df = centered_df.withColumn("features", vector_to_array(col("features")))
        pooled_model = fit_pooled_trees(
            array_df, num_rows, settings.trees, depth, settings.seed
        )
        return ShallowForest(tuple(features), pooled_model, label_range)
    estimator = RandomForestRegressor(
        numTrees=settings.trees,
        seed=settings.seed,
        featureSubsetStrategy=features_per_split,
        maxDepth=depth,
    )
    return ShallowForest(tuple(features), estimator.fit(centered_df), label_range)


def _repartition_deterministically(examples: DataFrame, rows: int) -> DataFrame:
    """Partition and sort by content hash, because MLlib samples weights by row position."""
    num_partitions = max(
        1, min(_DEFAULT_NUM_TASKS, rows // _MIN_TASK_ROWS), rows // _MAX_TASK_ROWS
    )
    row_hash = xxhash64("label", "features")
    return examples.repartition(num_partitions, row_hash).sortWithinPartitions(row_hash)


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("features")))
