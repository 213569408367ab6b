"""Means and covariances, the sufficient statistics for least squares, from one aggregation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    posexplode_outer,
    when,
)

from platmark.functions.columns import assemble_features
from platmark.functions.numbers import is_finite
from platmark.functions.statistics import varies

# Eigenvalues up to this fraction of the largest are rounding error and are treated as zero.
_ZERO_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Moments:
    """Population moments of a set of columns. A constant column has a variance of exactly 0."""

    columns: tuple[str, ...]
    rows: int
    mean: np.ndarray
    covariance: np.ndarray

    def select(self, columns: Sequence[str]) -> Moments:
        """Return the moments for a subset of the columns without rescanning the data."""
        idx = [self.columns.index(name) for name in columns]
        return Moments(
            tuple(columns), self.rows, self.mean[idx], self.covariance[np.ix_(idx, idx)]
        )

    def varies(self, column: str) -> bool:
        """Return whether the column has at least two distinct values."""
        return bool(self.select([column]).covariance.item() > 0)

    def correlation(self, col1: str, col2: str) -> float | None:
        """Return the Pearson correlation of two columns, or None if either is constant."""
        (var1, cov), (_, var2) = self.select([col1, col2]).covariance
        return (
            float(np.clip(cov / np.sqrt(var1 * var2), -1, 1))
            if var1 > 0 and var2 > 0
            else None
        )


@dataclass(frozen=True)
class Spectrum:
    """Eigendecomposition of a Gram matrix scaled to a unit diagonal.

    Scaling first makes the numerical rank independent of the columns' units.
    """

    scale: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    null_vectors: np.ndarray

    @classmethod
    def of(cls, gram: np.ndarray) -> Spectrum:
        """Decompose a symmetric matrix whose diagonal is positive."""
        scale = np.sqrt(gram.diagonal())
        eigvals, eigvecs = np.linalg.eigh(gram / np.outer(scale, scale))
        is_nonzero = eigvals > _ZERO_TOLERANCE * eigvals.max(initial=0)
        return cls(
            scale, eigvals[is_nonzero], eigvecs[:, is_nonzero], eigvecs[:, ~is_nonzero]
        )


def compute_moments(table: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments for up to a few dozen non-null columns. A missing column raises an error."""
    return _assemble_moments(_collect_matrix_rows(table, columns), columns)


def compute_moments_by_group(
    table: DataFrame, group_col: str, columns: Sequence[str]
) -> dict[str, Moments]:
    """Compute moments per group in one pass, for a low-cardinality column such as state."""
    rows_by_group = defaultdict(list)
    for row in _collect_matrix_rows(table, columns, group_col):
        rows_by_group[row[group_col]].append(row)
    return {
        name: _assemble_moments(rows, columns) for name, rows in rows_by_group.items()
    }


def _collect_matrix_rows(
    table: DataFrame, columns: Sequence[str], *group_cols: str
) -> list[Row]:
    """Collect one covariance matrix row per column, keeping codegen size linear in column count."""
    covariances = ", ".join(
        f"covar_pop(value, features[{slot}])" for slot in range(len(columns))
    )
    return (
        assemble_features(table, columns, group_cols)
        .select("*", posexplode_outer("features").alias("slot", "value"))
        .groupBy(*group_cols, "slot")
        .agg(
            count("*").alias("rows"),
            count_if(is_finite(col("value"))).alias("finite_rows"),
            varies(col("value")).alias("varies"),
            when(varies(col("value")), avg("value"))
            .otherwise(F.min("value"))
            .alias("mean"),
            expr(f"array({covariances})").alias("covariances"),
        )
        .collect()
    )


def _assemble_moments(rows: Sequence[Row], columns: Sequence[str]) -> Moments:
    dim = len(columns)
    mean = np.zeros(dim)
    covariance = np.zeros((dim, dim))
    non_constant = np.zeros(dim)
    for row in rows:
        if row.finite_rows < row.rows:
            raise ValueError(f"{columns[row.slot]} has missing or infinite values")
        mean[row.slot], non_constant[row.slot] = row.mean, row.varies
        covariance[row.slot] = row.covariances
    covariance = (covariance + covariance.T) / 2 * np.outer(non_constant, non_constant)
    return Moments(tuple(columns), rows[0].rows if rows else 0, mean, covariance)
