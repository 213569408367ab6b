"""Aggregate expressions for goodness-of-fit and error metrics.

Undefined statistics are null. Constant input is detected by comparing its min and max, since
floating-point error can leave its computed variance slightly off zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    lit,
    signum,
    skewness,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)


def total(count: Column | str, condition: Column | str | None = None) -> Column:
    """Sum ``count``, optionally filtered by ``condition``; return 0 if no rows match."""
    count, condition = (
        col(arg) if isinstance(arg, str) else arg for arg in (count, condition)
    )
    return coalesce(
        F.sum(count if condition is None else when(condition, count)), lit(0)
    )


def varies(value: Column) -> Column:
    """Return whether there are at least two distinct values, or null if there are no values."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation of rows with both values; null if either is constant."""
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        varies(x) & varies(y), when(F.abs(corr) > 1, signum(corr)).otherwise(corr)
    )


def sample_skewness(value: Column) -> Column:
    """Compute bias-corrected skewness; null for fewer than three values, 0 if all are equal."""
    n = F.count(value).cast("double")
    corrected = skewness(value) * try_divide(sqrt(n * (n - 1)), n - 2)
    return when(n >= 3, when(varies(value), corrected).otherwise(0.0))


def bias(actual: Column, predicted: Column) -> Column:
    """Compute the mean error; a positive value indicates over-prediction."""
    return avg(predicted - actual)


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error (MAE)."""
    return avg(F.abs(predicted - actual))


def r2(actual: Column, predicted: Column) -> Column:
    """Compute ``1 - SSE / SST``, which may be negative; null if the actual values are constant."""
    error = predicted - actual
    return when(varies(actual), 1 - try_divide(avg(error * error), var_pop(actual)))


def adjusted_r2(actual: Column, predicted: Column, features: int) -> Column:
    """Compute R2 adjusted for ``features`` predictors; null without residual degrees of freedom."""
    n = F.count(actual)
    residual_dof = n - features - 1
    return when(
        residual_dof > 0,
        1 - (1 - r2(actual, predicted)) * try_divide(n - 1, residual_dof),
    )
