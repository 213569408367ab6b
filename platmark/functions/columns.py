"""Helpers for DataFrames whose column names are derived from the data.

Category values become column names, so names may contain any character and may differ only in case.
Spark resolves names case-insensitively, so these helpers address columns by position.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, map_keys, map_values, posexplode

from platmark.functions.text import sql_literal, sql_name

# Optional map column holding any number of additional sparse features, keyed by name.
SHARES_COLUMN = "shares"


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the named columns are non-null."""
    return expr(
        " AND ".join(f"{sql_name(name)} IS NOT NULL" for name in names) or "true"
    )


def text_array(values: Iterable[str | None]) -> Column:
    """Build a string array literal in a single call, regardless of its length."""
    return expr(f"CAST(array({', '.join(map(sql_literal, values))}) AS array<string>)")


def int_array(values: Iterable[int | None]) -> Column:
    """Build an integer array literal in a single call, regardless of its length."""
    return expr(f"CAST(array({', '.join(map(sql_literal, values))}) AS array<int>)")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Make names unique by appending ``~2``, ``~3``, etc. to case-insensitive duplicates."""
    unique_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.upper().lower() in unique_names:
            suffix += 1
            candidate = f"{name}~{suffix}"
        unique_names[candidate.upper().lower()] = candidate
    return list(unique_names.values())


def assemble_features(
    df: DataFrame, features: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep_cols`` and assemble the named features into a ``features`` array of doubles.

    Names must match exactly. A feature that is not a column is looked up in the ``SHARES_COLUMN``
    map and defaults to 0 for rows without that key. If there is no such map column, a missing
    feature raises ``ValueError``.
    """
    aliases = {name: f"c{position}" for position, name in enumerate(df.columns)}
    sparse_features = [name for name in features if name not in aliases]
    missing = [name for name in keep_cols if name not in aliases] + (
        [] if SHARES_COLUMN in aliases else sparse_features
    )
    if missing:
        raise ValueError(
            f"the table has no column named {', '.join(map(repr, missing))}"
        )
    dense_sql = ", ".join(aliases[name] for name in features if name in aliases)
    feature_array = expr(f"CAST(array({dense_sql}) AS array<double>)")
    if sparse_features:
        dense_positions = [
            position for position, name in enumerate(features) if name in aliases
        ]
        feature_array = _merge_share_features(
            list(features), dense_positions, feature_array, col(aliases[SHARES_COLUMN])
        )
    passthrough_cols = (col(aliases[name]).alias(name) for name in keep_cols)
    return df.toDF(*aliases.values()).select(
        *passthrough_cols, feature_array.alias("features")
    )


def to_long(df: DataFrame, key: str = "geoid") -> DataFrame:
    """Unpivot a numeric DataFrame into one ``(key, feature, value)`` row per cell."""
    features = [name for name in df.columns if name != key]
    exploded_df = assemble_features(df, features, [key]).select(
        key, posexplode("features").alias("at", "value")
    )
    return exploded_df.select(
        key, text_array(features)[col("at")].alias("feature"), "value"
    )


def _merge_share_features(
    features: list[str],
    dense_positions: list[int],
    dense_values: Column,
    shares: Column,
) -> Column:
    """Place ``dense_values`` at ``dense_positions`` and fill the other features from ``shares``.

    Spark's map lookup is a linear scan per key, so this vectorizes the lookup over each batch.
    """

    def densify(
        dense_values: pa.Array, share_keys: pa.Array, share_values: pa.Array
    ) -> pa.Array:
        num_rows = len(dense_values)
        num_features = len(features)
        all_values = pa.concat_arrays(
            [pa.array([0.0]), dense_values.flatten(), share_values.flatten()]
        )
        take_indices = np.zeros((num_rows, num_features), np.int32)
        take_indices[:, dense_positions] = 1 + np.arange(
            num_rows * len(dense_positions)
        ).reshape(num_rows, len(dense_positions))
        feature_indices = pc.index_in(
            share_keys.flatten(), pa.array(features, share_keys.type.value_type)
        )
        matches = pc.indices_nonzero(
            pc.and_(feature_indices.is_valid(), share_values.flatten().is_valid())
        )
        row_indices = share_keys.value_parent_indices().take(matches).to_numpy()
        take_indices[row_indices, feature_indices.take(matches).to_numpy()] = (
            1 + num_rows * len(dense_positions) + matches.to_numpy()
        )
        offsets = pa.array(np.arange(num_rows + 1) * num_features, pa.int32())
        return pa.ListArray.from_arrays(
            offsets, all_values.take(take_indices.ravel()), mask=share_keys.is_null()
        )

    share_values = map_values(shares).cast("array<double>")
    return arrow_udf(densify, "array<double>")(
        dense_values, map_keys(shares), share_values
    )
