"""Evaluation of fitted models. No fitting happens here, so held-out rows cannot leak into one."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, var_pop, when

from platmark.functions.statistics import bias, mean_absolute_error, r2
from platmark.operators.splits import TEST, TRAIN


class Predictor(Protocol):
    """A fitted regression model."""

    features: tuple[str, ...]

    def predict(self, table: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and a ``predicted`` column."""


def predictions(
    model: Predictor, table: DataFrame, key: str, label: str, split: Column
) -> DataFrame:
    """Return ``(key, split, actual, predicted)`` per row; ``split`` is an expression on the key."""
    return model.predict(table, [key, label]).select(
        key, split.alias("split"), col(label).alias("actual"), "predicted"
    )


def actual_and_predicted_for_side(split: str) -> tuple[Column, Column]:
    """Return the actual and predicted columns, set to null for rows outside ``split``."""
    in_split = col("split") == split
    return when(in_split, col("actual")), when(in_split, col("predicted"))


def exam(predictions_df: DataFrame, split: str = TEST) -> DataFrame:
    """Return one row with the train and test row counts and the metrics for ``split``."""
    actual, predicted = actual_and_predicted_for_side(split)
    return predictions_df.agg(
        count_if(col("split") == TRAIN).alias("n_train"),
        count_if(col("split") == TEST).alias("n_test"),
        bias(actual, predicted).alias("bias"),
        mean_absolute_error(actual, predicted).alias("mae"),
        r2(actual, predicted).alias("r2"),
        var_pop(predicted).alias("prediction_variance"),
    )


def with_actual_range(predictions_df: DataFrame) -> DataFrame:
    """Add each split's min and max actual value, the endpoints of its identity line."""
    range_df = predictions_df.groupBy("split").agg(
        F.min("actual").alias("actual_min"), F.max("actual").alias("actual_max")
    )
    joined_df = predictions_df.join(broadcast(range_df), "split")
    return joined_df.select(*predictions_df.columns, "actual_min", "actual_max")
