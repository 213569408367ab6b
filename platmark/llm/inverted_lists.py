"""Shared helpers for vector operators: validation, k-means inverted lists and tiled comparison."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from platmark.runtime import create_local_dataframe

MAX_BATCH_CELLS = 2**20


@dataclass(frozen=True)
class InvertedListSettings:
    """Settings for partitioning vectors into inverted lists.

    The centroids are fitted on at most ``sample_rows`` vectors, sampled by hash; every vector is
    then indexed. A task compares at most about ``tile_rows`` probe vectors with as many members.
    """

    sample_rows: int = 2**15
    max_lists: int = 2**11
    tile_rows: int = 2**13
    seed: int = 0

    def lists_for(self, vector_count: int) -> int:
        """Return the list count, lower than on a single machine as each probe is a shuffled row."""
        return min(max(round(math.sqrt(vector_count) / 4), 1), self.max_lists)


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and non-zero, with only finite components."""
    finite = forall(vector, lambda component: F.abs(component) < math.inf)
    return coalesce(
        finite & exists(vector, lambda component: component != 0), lit(False)
    )


def split_by_dimension(vectors: DataFrame) -> Iterator[tuple[int, DataFrame, int]]:
    """Yield ``(dimension, rows, row count)`` for each ``vector`` dimension, in ascending order."""
    for dimension, count in sorted(vectors.groupBy(size("vector")).count().collect()):
        yield dimension, vectors.where(size("vector") == dimension), count


def sample(vectors: DataFrame, rows: int, limit: int) -> pa.Table:
    """Sample up to ``limit`` ``(vec_id, vector)`` pairs by hash. ``rows`` is the input count."""
    row_hash = xxhash64("vec_id", "vector")
    pairs = vectors.select("vec_id", "vector")

    def take_by_hash(df: DataFrame) -> pa.Table:
        return df.orderBy(row_hash).limit(limit).toArrow()

    # Pre-filter by hash so most tasks have little to sort. The filter can match nothing when the
    # input is a few heavily duplicated rows, so fall back to the full input.
    return take_by_hash(
        pairs.where(pmod(row_hash, lit(max(rows, 1))) < limit)
    ) or take_by_hash(pairs)


def matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().astype(np.float64).reshape(len(combined), -1)


def slice_batches(
    batches: Iterable[pa.Array], cells_per_row: int
) -> Iterator[pa.Array]:
    """Split batches into slices small enough to fit ``cells_per_row`` values per row in memory."""
    step = max(MAX_BATCH_CELLS // cells_per_row, 1)
    return (
        batch[start : start + step]
        for batch in batches
        for start in range(0, len(batch), step)
    )


def normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and L2 norms, avoiding overflow and underflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1))
    scaled = np.ldexp(vectors, -exponents[:, None])
    norms = np.linalg.norm(scaled, axis=1)
    return scaled / norms[:, None], np.ldexp(norms, exponents)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between ``points`` (rows) and ``others`` (columns)."""
    distances = points @ (-2 * others.T)
    distances += (others**2).sum(axis=1)
    distances += (points**2).sum(axis=1)[:, None]
    return distances


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    distances = (
        squared_distances(batch, centroids)
        for batch in slice_batches([points], len(centroids))
    )
    return np.concatenate([batch.argmin(axis=1) for batch in distances])


def k_means(
    points: np.ndarray, k: int, points_each: int = 32, iterations: int = 6
) -> np.ndarray:
    """Fit up to ``k`` centroids on the first points of a randomly ordered sample."""
    points = points[: k * points_each]
    centroids = np.unique(points[:k], axis=0)
    for _ in range(iterations):
        labels = find_nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(labels, axis, len(centroids)) for axis in points.T], axis=1
        )
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


def compare_in_tiles(
    probes: DataFrame,
    members: DataFrame,
    compare: Callable[[pa.Table, pa.Table], dict[str, np.ndarray]],
    output_schema: pa.Schema,
    tile_rows: int,
) -> DataFrame:
    """Compare every probe with every member of its ``list`` exactly once, in bounded-size tiles.

    Both sides have a ``node`` that is unique within a list. A list's members are hash-partitioned
    on it into shards and its probes into waves; each (wave, shard) pair is one tile. A skewed list
    with a third of all rows therefore just produces more tiles, and only the counts per list are
    collected and broadcast.
    """
    sides = probes.select("list", lit(True).alias("probe")).union(
        members.select("list", lit(False))
    )
    partition_counts = (
        ceil(count_if(side) / tile_rows) for side in (col("probe"), ~col("probe"))
    )
    grid = [
        row
        for row in sides.groupBy("list").agg(*partition_counts).collect()
        if row[1] and row[2]
    ]
    grid = broadcast(
        create_local_dataframe(
            probes.sparkSession, grid, "list int, waves int, shards int"
        )
    )

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
        salted = df.join(grid, "list").withColumns(
            {salt_col: pmod(xxhash64("node"), col(f"{salt_col}s")).cast("int")}
        )
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from one table.
        columns = [*df.columns, "wave", "shard"]
        return (
            replicated.select(columns).toDF(*columns).groupBy("list", "wave", "shard")
        )

    def compare_tile(left, right):
        return (
            pa.table(compare(left, right), output_schema)
            if left and right
            else output_schema.empty_table()
        )

    cogrouped = group_by_tile(probes, "wave", "shard").cogroup(
        group_by_tile(members, "shard", "wave")
    )
    return cogrouped.applyInArrow(compare_tile, from_arrow_schema(output_schema))
