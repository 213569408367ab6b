"""Univariate feature screening against the label: trend lines, error metrics and skewness.

These statistics back a scatter plot per feature. Features are unpivoted into (x, y) points so that
all are processed in one pass. The results joined back have one row per feature, and are broadcast
only if the features were listed explicitly or the measured size is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    first,
    posexplode_outer,
    regr_slope,
    try_divide,
    when,
)

from platmark.functions.columns import assemble_features, text_array
from platmark.functions.numbers import is_finite
from platmark.functions.statistics import (
    correlation,
    mean_absolute_error,
    sample_skewness,
    varies,
)
from platmark.operators.feature_table import FeatureTable
from platmark.operators.joins import measured
from platmark.runtime import materialize, create_local_dataframe


def compute_feature_skewness(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute the sample size and bias-corrected skewness of each feature."""
    stats = (
        _get_finite_points(df, features, label)
        .groupBy("slot")
        .agg(_count(), _skewness())
    )
    return _join_feature_names(stats, features)


def compute_trend_points(
    df: DataFrame, features: Sequence[str], label: str, key: str
) -> DataFrame:
    """Return each feature's data points with its least-squares coefficients and fitted values."""
    return _with_trend_lines(_get_finite_points(df, features, label, key)).select(
        text_array(features)[col("slot")].alias("feature"),
        key,
        col("x").alias("value"),
        col("y").alias(label),
        "slope",
        "intercept",
        "fitted",
    )


def screen_features(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Fit a univariate linear regression of the label on each feature and return fit metrics.

    Each fit uses the rows where both the feature and the label are finite. Constant features get
    null coefficients.
    """
    return _join_feature_names(
        _compute_fit_metrics(
            _with_trend_lines(_get_finite_points(df, features, label)), "slot"
        ),
        features,
    )


def screen_table(table: FeatureTable, label: str) -> DataFrame:
    """Compute the ``screen_features`` metrics for every feature in a table.

    Feature names are collected to the driver only if there are few of them.
    """
    share_names = table.few_share_names()
    if share_names is not None:
        features = [*table.fixed, *share_names]
        points = _unpivot_features(table.rows, features, label)
        return _join_feature_names(
            _compute_fit_metrics(_with_trend_lines(points), "slot"), features
        )

    points = table.cells(keep=[label]).selectExpr(
        "feature", "value AS x", f"{label} AS y"
    )
    coefficients = measured(materialize(_fit_lines(points, "feature")))
    metrics = _compute_fit_metrics(
        _with_fitted_values(points.join(coefficients, "feature")), "feature"
    )
    return table.names().join(metrics, "feature", "left").fillna(0, subset=["n"])


def _compute_fit_metrics(fitted_points: DataFrame, group_col: str) -> DataFrame:
    x, y = col("x"), col("y")
    mae = mean_absolute_error(y, col("fitted"))
    corr = correlation(x, y)
    return fitted_points.groupBy(group_col).agg(
        _count(),
        first("slope").alias("slope"),
        first("intercept").alias("intercept"),
        (corr * corr).alias("r2"),
        mae.alias("mae"),
        try_divide(mae, F.sum(y)).alias("mae_over_total"),
        corr.alias("corr"),
        _skewness(),
    )


def _count() -> Column:
    return count("*").alias("n")


def _skewness() -> Column:
    return sample_skewness(col("x")).alias("skewness")


def _get_finite_points(
    df: DataFrame, features: Sequence[str], label: str, *id_cols: str
) -> DataFrame:
    points = _unpivot_features(df, features, label, *id_cols)
    return points.where(is_finite(col("x")) & is_finite(col("y")))


def _unpivot_features(
    df: DataFrame, features: Sequence[str], label: str, *id_cols: str
) -> DataFrame:
    return assemble_features(df, features, [label, *id_cols]).select(
        *id_cols,
        posexplode_outer("features").alias("slot", "x"),
        col(label).cast("double").alias("y"),
    )


def _fit_lines(points: DataFrame, group_col: str) -> DataFrame:
    x, y = col("x"), col("y")
    slope = when(varies(x), when(varies(y), regr_slope(y, x)).otherwise(0.0))
    return points.groupBy(group_col).agg(
        slope.alias("slope"), (avg(y) - slope * avg(x)).alias("intercept")
    )


def _with_fitted_values(points: DataFrame) -> DataFrame:
    return points.withColumn("fitted", col("intercept") + col("slope") * col("x"))


def _with_trend_lines(points: DataFrame) -> DataFrame:
    return _with_fitted_values(
        points.join(broadcast(_fit_lines(points, "slot")), "slot")
    )


def _join_feature_names(metrics: DataFrame, features: Sequence[str]) -> DataFrame:
    """Join feature names to their metrics, keeping features that have no data points."""
    names = create_local_dataframe(
        metrics.sparkSession, enumerate(features), "slot int, feature string"
    )
    return (
        names.join(broadcast(metrics), "slot", "left")
        .drop("slot")
        .fillna(0, subset=["n"])
    )
