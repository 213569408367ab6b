"""Pearson correlations between the columns of a table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    nullifzero,
    posexplode,
    posexplode_outer,
    sign,
    sqrt,
    var_pop,
    when,
)

from platmark.functions.columns import assemble_features, text_array
from platmark.functions.numbers import finite, is_finite
from platmark.functions.statistics import correlation, varies
from platmark.operators.feature_table import FeatureTable
from platmark.runtime import materialize, create_local_dataframe


def compute_pairwise_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the full matrix for a few columns; each pair uses the rows where both are finite."""
    x, y = col("x"), col("y")
    remaining_features = F.slice("features", col("slot") + 1, len(features))
    upper_triangle = (
        assemble_features(df, features)
        .select("features", posexplode_outer("features").alias("slot", "x"))
        .select("slot", "x", posexplode_outer(remaining_features).alias("step", "y"))
        .where(is_finite(x) & is_finite(y))
        .groupBy("slot", "step")
        .agg(count("*").alias("n"), correlation(x, y).alias("corr"))
    )
    indexed_features = list(enumerate(features))
    pairs = create_local_dataframe(
        df.sparkSession,
        [
            (min(i, j), abs(i - j), a, b)
            for i, a in indexed_features
            for j, b in indexed_features
        ],
        "slot int, step int, feature_a string, feature_b string",
    )
    matrix = pairs.join(broadcast(upper_triangle), ["slot", "step"], "left")
    return matrix.drop("slot", "step").fillna(0, subset=["n"])


def feature_correlations(
    table: FeatureTable, tile_features: int = 256, tile_rows: int = 8_192
) -> DataFrame:
    """Correlate all feature pairs in an arbitrarily wide table with no missing values.

    A correlation is the inner product of two standardised columns, or null if either is constant.
    Each task multiplies pairs of ``tile_rows`` by ``tile_features`` tiles and Spark sums the
    products. No raw values are shuffled; only each feature's name, mean and norm are collected.
    """
    spark = table.rows.sparkSession
    names = sorted([*table.fixed, *table.share_names()])
    vectors = materialize(assemble_features(table.rows, names))
    value = col("value")
    exploded = vectors.select(posexplode("features").alias("slot", "value"))
    norm = when(varies(value), sqrt(var_pop(value) * count("*")))
    stats = sorted(exploded.groupBy("slot").agg(avg(value), nullifzero(norm)).collect())
    if not stats:
        # Use a placeholder row so an empty table still yields every pair, like a single-row table.
        vectors = create_local_dataframe(
            spark, [([0.0] * len(names),)], "features array<double>"
        )
    _, means, norms = np.array(stats or [(None, None, None)], float).T

    def multiply_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = np.split(
            np.arange(len(names)), range(tile_features, len(names), tile_features)
        )
        for batch in batches:
            for start in range(0, len(batch), tile_rows):
                chunk = batch["features"].slice(start, tile_rows)
                values = (
                    chunk.flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(len(chunk), -1)
                )
                z = (values - means) / norms
                for left, right in combinations_with_replacement(blocks, 2):
                    a, b = np.nonzero(left[:, None] < right)
                    product = (z[:, left].T @ z[:, right])[a, b]
                    yield pa.record_batch(
                        {"a": left[a], "b": right[b], "product": product}
                    )

    raw_corr = finite(F.sum("product"))
    corr = when(F.abs(raw_corr) > 1, sign(raw_corr)).otherwise(raw_corr)
    pairs = vectors.mapInArrow(
        multiply_tiles, "a long, b long, product double"
    ).groupBy("a", "b")
    name_cols = (text_array(names)[col(side)].alias(f"feature_{side}") for side in "ab")
    return pairs.agg(corr.alias("corr")).select(
        *name_cols, "corr", F.abs("corr").alias("abs_corr")
    )
