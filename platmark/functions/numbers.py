"""Arithmetic expressions that never raise, whether or not ANSI mode is enabled."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_LONG_LIMIT = float(2**63)


def is_finite(value: Column) -> Column:
    """Return whether the value is finite, or null for null. Spark sorts NaN above infinity."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def whole(value: Column) -> Column:
    """Round to the nearest integer, ties away from zero; return null if it cannot fit a bigint."""
    # Two casts are exact, and much cheaper than round(), which goes through a decimal.
    truncated = value.cast("long")
    rounded = truncated + ((value - truncated) * 2).cast("long")
    return when((value >= -_LONG_LIMIT) & (value < _LONG_LIMIT), rounded)


def safe_ratio(part: Column, total: Column) -> Column:
    """Return ``part / total``, or 0 if ``total`` is 0. Otherwise nulls propagate."""
    return when(total == 0, 0.0).otherwise(part / total)


def complement_ratio(part: Column, total: Column) -> Column:
    """Return ``1 - part / total``, or 0 (not 1) if ``total`` is 0."""
    return when(total == 0, 0.0).otherwise(1 - part / total)


def growth_rate(past: Column, now: Column) -> Column:
    """Return the relative change from ``past`` to ``now``, or 0 if ``past`` is 0."""
    return safe_ratio(now.cast("double") - past, past)
