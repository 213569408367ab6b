"""Ordinary least squares with an intercept and no regularization.

Spark aggregates the rows into moments, leaving one normal equation per feature. Flags such as
``homecity`` are often constant, and features are often collinear. MLlib falls back to an iterative
solver in those cases; this module returns the unique minimum-norm solution.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode

from platmark.functions.columns import assemble_features
from platmark.models.moments import Moments, Spectrum, compute_moments


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. With no training rows, its parameters and predictions are null."""

    features: tuple[str, ...]
    rows: int
    intercept: float | None
    coefficients: tuple[float | None, ...]

    def parameters(self) -> dict[str, float | None]:
        """Return the intercept, followed by each feature's coefficient on its original scale."""
        return {
            "intercept": self.intercept,
            **dict(zip(self.features, self.coefficients)),
        }

    def predict(self, table: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and a ``predicted`` column."""
        return self.examples(table, keep_cols).select(
            *keep_cols, self._predicted().alias("predicted")
        )

    def examples(self, table: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and a ``features`` array column."""
        return assemble_features(table, self.features, keep_cols)

    def swap_losses(self, pairs_df: DataFrame) -> DataFrame:
        """Return the squared error increase from replacing each feature with its donor value."""
        slot = col("slot")
        delta = col("coefficient") * (col("donor")[slot] - col("features")[slot])
        error = self._predicted() - col("label")
        loss = delta * (2 * error + delta)
        coefficients = posexplode(lit(list(self.coefficients))).alias(
            "slot", "coefficient"
        )
        return pairs_df.select("*", coefficients).select("slot", loss.alias("loss"))

    def _predicted(self) -> Column:
        terms = (
            col("features")[slot] * value
            for slot, value in enumerate(self.coefficients)
        )
        return sum(terms, lit(self.intercept).cast("double"))


def fit_linear(table: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Regress ``label`` on ``features`` in one pass. The rows must have no missing values."""
    return solve_least_squares(
        compute_moments(table, [*features, label]), features, label
    )


def solve_least_squares(
    moments: Moments, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a model on a subset of the columns in ``moments``. Constant features get a 0 slope."""
    if not moments.rows:
        return LinearModel(tuple(features), 0, None, (None,) * len(features))
    non_constant = [name for name in features if moments.varies(name)]
    selected = moments.select([*non_constant, label])
    spectrum = Spectrum.of(selected.covariance[:-1, :-1])
    projections = spectrum.vectors.T @ (selected.covariance[:-1, -1] / spectrum.scale)
    slopes = spectrum.vectors @ (projections / spectrum.values) / spectrum.scale
    # The null-space component does not affect predictions; remove it to minimize the norm.
    null_basis, _ = np.linalg.qr(spectrum.null_vectors / spectrum.scale[:, None])
    slopes -= null_basis @ (null_basis.T @ slopes)
    intercept = float(selected.mean[-1] - selected.mean[:-1] @ slopes)
    slope_by_feature = dict(zip(non_constant, slopes.tolist()))
    coefficients = tuple(slope_by_feature.get(name, 0.0) for name in features)
    return LinearModel(tuple(features), moments.rows, intercept, coefficients)
