"""Record-level linear and random forest models of each parcel's market value."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from platmark.functions.numbers import is_finite
from platmark.functions.statistics import adjusted_r2, mean_absolute_error, r2
from platmark.models.evaluation import predictions
from platmark.models.forest import DEFAULT_FOREST, ForestSettings
from platmark.models.linear import fit_linear
from platmark.models.shallow_forest import fit_shallow_forest
from platmark.operators.splits import TRAIN, assign_stable_split
from platmark.rules import DEFAULT_RULES, Rules
from platmark.runtime import create_local_dataframe

VALUE_LABEL = "totalmarketvalue"
VALUE_FEATURES = (
    "assessedlandvalue",
    "assessedimprovementvalue",
    "taxamount",
    "lotsizesquarefeet",
)


def run_value_regression(
    parcels_df: DataFrame, features: Sequence[str] = VALUE_FEATURES
) -> DataFrame:
    """Fit a regression on all complete parcels; return coefficients and metrics as ``(name, value)``."""
    complete_df = _filter_complete_parcels(parcels_df, features)
    model = fit_linear(complete_df, features, VALUE_LABEL)
    actual = col(VALUE_LABEL)
    predicted = col("predicted")
    metrics_df = model.predict(complete_df, [VALUE_LABEL]).agg(
        count("*").cast("double").alias("n"),
        mean_absolute_error(actual, predicted).alias("mae"),
        r2(actual, predicted).alias("r2"),
        adjusted_r2(actual, predicted, len(features)).alias("adjusted_r2"),
    )
    spark = parcels_df.sparkSession
    coefficients_df = create_local_dataframe(
        spark, model.parameters().items(), "name string, value double"
    )
    return coefficients_df.union(metrics_df.unpivot([], None, "name", "value"))


def run_value_forest(
    parcels_df: DataFrame,
    features: Sequence[str] = VALUE_FEATURES,
    rules: Rules = DEFAULT_RULES,
    settings: ForestSettings = DEFAULT_FOREST,
    max_depth: int = 6,
) -> DataFrame:
    """Fit a forest on the training split; return actual and predicted values for all complete parcels."""
    complete_df = _filter_complete_parcels(parcels_df, features)
    split = assign_stable_split("parcel_id", rules)
    forest = fit_shallow_forest(
        complete_df.where(split == TRAIN), features, VALUE_LABEL, max_depth, settings
    )
    # Rebalance partitions first, since scoring a row costs far more than shuffling it.
    return predictions(
        forest, complete_df.hint("rebalance"), "parcel_id", VALUE_LABEL, split
    )


def _filter_complete_parcels(
    parcels_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    all_finite = reduce(
        and_, (is_finite(col(name)) for name in (VALUE_LABEL, *features))
    )
    return parcels_df.where(all_finite).select("parcel_id", VALUE_LABEL, *features)
