"""Variance inflation factors (VIF) for detecting and removing multicollinearity."""

from __future__ import annotations

import math
from itertools import compress, count
from typing import NamedTuple

import numpy as np

from platmark.models.moments import Moments, Spectrum

# VIFs above this threshold are reported as infinite.
EXACT_FIT_VIF = 1e10

# VIFs within this relative tolerance of the maximum are treated as tied with it.
_TIE_TOLERANCE = 1e-4

# A feature is perfectly collinear if its squared projection onto the null space exceeds this.
_NULL_SPACE_TOLERANCE = 1e-14


class VifResult(NamedTuple):
    """A feature's elimination round (None if retained) and its last computed VIF."""

    feature: str
    dropped_round: int | None
    vif: float | None


def variance_inflation(
    moments: Moments, centered: bool = False
) -> dict[str, float | None]:
    """Return each column's VIF: total over residual sum of squares when regressed on the others.

    The centered VIF includes an intercept and is the standard definition. The uncentered VIF
    omits it, so it also flags columns that only share a large mean. Columns with a zero sum of
    squares map to None, and perfectly collinear columns map to infinity.
    """
    gram = moments.covariance
    if not centered:
        gram = gram + np.outer(moments.mean, moments.mean)
    is_defined = gram.diagonal() > 0
    spectrum = Spectrum.of(gram[np.ix_(is_defined, is_defined)])
    vifs = (spectrum.vectors**2 / spectrum.values).sum(axis=1).clip(min=1)
    is_exact_fit = (spectrum.null_vectors**2).sum(axis=1) > _NULL_SPACE_TOLERANCE
    vifs[is_exact_fit | (vifs > EXACT_FIT_VIF)] = math.inf
    vif_by_column = dict(zip(compress(moments.columns, is_defined), vifs.tolist()))
    return {name: vif_by_column.get(name) for name in moments.columns}


def eliminate_collinear(moments: Moments, threshold: float = 10.0) -> list[VifResult]:
    """Drop constant columns, then the highest-VIF column until no VIF exceeds ``threshold``.

    On a tie, the column whose name sorts last is dropped. All rounds reuse the same moments.
    """
    results = [
        VifResult(name, 0, None) for name in moments.columns if not moments.varies(name)
    ]
    remaining = [name for name in moments.columns if moments.varies(name)]
    for round_number in count(1):
        vifs = variance_inflation(moments.select(remaining), centered=True)
        max_vif = max(vifs.values(), default=-math.inf)
        if max_vif <= threshold:
            break
        to_drop = max(
            name for name in remaining if vifs[name] >= max_vif * (1 - _TIE_TOLERANCE)
        )
        results.append(VifResult(to_drop, round_number, vifs[to_drop]))
        remaining.remove(to_drop)
    return results + [VifResult(name, None, vifs[name]) for name in remaining]
