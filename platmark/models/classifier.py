"""Estimate the probability of a binary label, such as whether a city is a strong market.

With 0/1 labels, squared error selects the same splits as Gini impurity, and a leaf's mean is its
positive rate. A regression forest therefore gives probabilities, even when trained on a single class.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from platmark.models.forest import DEFAULT_FOREST, ForestSettings
from platmark.models.shallow_forest import ShallowForest, fit_shallow_forest

# Shallow trees have more samples per leaf, giving more stable probabilities than unpruned trees.
DEPTH = 5


@dataclass(frozen=True)
class Classifier:
    """A fitted binary classifier. Predictions are null if the training set was empty."""

    forest: ShallowForest

    def predict(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, the ``probability`` of class 1 and the ``predicted`` class."""
        scored = self.forest.predict(df, keep_cols).withColumnRenamed(
            "predicted", "probability"
        )
        return scored.withColumn("predicted", (col("probability") >= 0.5).cast("int"))


def fit_classifier(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> Classifier:
    """Fit a classifier on a 0/1 label. Rows must have no missing values."""
    return Classifier(
        fit_shallow_forest(df, features, label, DEPTH, settings, "onethird")
    )
