"""Embedding deduplication by product quantisation (Jégou et al., 2011), with full recall.

A cosine threshold is equivalent to a radius between unit vectors. Each vector is assigned to the
inverted list of its nearest coarse centroid, where it is stored as one byte per subspace of its
residual. A probe vector gets its approximate distance to every member from small lookup tables,
and only candidates that could be within the radius are reranked by exact cosine similarity. Two
bounds guarantee that no match is missed:

- Of two close vectors in different lists, one lies within half the radius of the plane between
  the two centroids. So a vector probes only the lists whose boundary is within that distance.
- An approximate distance is off by at most the member's quantisation error, stored with its codes.

Identical vectors are deduplicated first, and each tile emits only link counts and a spanning
forest, so a large group of near-duplicates is never materialised as a table of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from platmark.llm.components import connected_components, find_local_roots
from platmark.llm.inverted_lists import (
    InvertedListSettings,
    split_by_dimension,
    compare_in_tiles,
    normalise_vectors,
    k_means,
    slice_batches,
    matrix,
    find_nearest_centroids,
    sample,
    squared_distances,
    is_valid_vector,
)
from platmark.llm.ragged import Ragged, lengths_to_offsets
from platmark.operators.joins import allow_skew_join
from platmark.runtime import materialize

_ENCODED_SCHEMA = "home int, probes array<int>, codes binary, error double"
_LINK_COUNT_SCHEMA = pa.schema(dict.fromkeys(["node", "root", "links"], pa.int64()))
_CODEBOOK_SIZE = 256
_PROBE_BATCH_SIZE = 128
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Quantiser:
    """Coarse centroids, and a codebook for each block of ``subspace_width`` residual dimensions."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]
    subspace_width: int

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, list_count: int, subspace_width: int
    ) -> Quantiser:
        """Fit the centroids and codebooks on a sample of unit vectors in random order."""
        centroids = k_means(unit_vectors, list_count, points_each=128)
        residuals = _split_subspaces(
            unit_vectors - centroids[find_nearest_centroids(unit_vectors, centroids)],
            subspace_width,
        )
        codebooks = [
            k_means(subspace, _CODEBOOK_SIZE, points_each=16) for subspace in residuals
        ]
        return cls(centroids, codebooks, subspace_width)

    def code(self, radius: float, vectors: pa.ListArray) -> pa.StructArray:
        """Encode each vector as its assigned list, lists to probe, codes and quantisation error."""
        unit_vectors, _ = normalise_vectors(matrix(vectors))
        distances = squared_distances(unit_vectors, self.centroids)
        list_ids = distances.argmin(axis=1).astype(np.int32)
        centroid_distances = np.sqrt(
            np.maximum(squared_distances(self.centroids[list_ids], self.centroids), 0)
        )
        probe_mask = (
            distances - distances.min(axis=1, keepdims=True)
            <= radius * centroid_distances + _ROUNDING_TOLERANCE
        )
        probes = Ragged(
            np.nonzero(probe_mask)[1].astype(np.int32),
            lengths_to_offsets(probe_mask.sum(axis=1)),
        )

        codes = np.zeros((len(unit_vectors), len(self.codebooks)), np.uint8)
        squared_error = np.zeros(len(unit_vectors))
        residuals = _split_subspaces(
            unit_vectors - self.centroids[list_ids], self.subspace_width
        )
        for code, subspace, codebook in zip(
            codes.T, residuals, self.codebooks, strict=True
        ):
            code[:] = find_nearest_centroids(subspace, codebook)
            squared_error += ((subspace - codebook[code]) ** 2).sum(axis=1)
        packed = Ragged(
            codes.ravel(), np.arange(len(unit_vectors) + 1) * len(self.codebooks)
        )
        columns = [
            list_ids,
            probes.to_lists(),
            packed.to_binary(),
            np.sqrt(squared_error),
        ]
        return pa.StructArray.from_arrays(columns, ["home", "probes", "codes", "error"])

    def table_distances(
        self, list_id: int, codes: np.ndarray, unit_vectors: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from a list's encoded members (rows) to exact unit vectors."""
        residuals = _split_subspaces(
            unit_vectors - self.centroids[list_id], self.subspace_width
        )
        distances = np.zeros((len(codes), len(unit_vectors)), np.float32)
        for code, subspace, codebook in zip(
            codes.T, residuals, self.codebooks, strict=True
        ):
            distances += squared_distances(codebook, subspace).take(code, axis=0)
        return distances


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: InvertedListSettings = InvertedListSettings(),
    subspace_width: int = 8,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group near-duplicates, returning ``(vec_id, n_links, component_id, kept)`` for every row.

    Rows are linked if their cosine similarity, in double precision, is at least ``threshold``, so
    exact duplicates are linked too. A component is identified by its smallest id, and the rows
    with that id are kept. A row with a null id is linked as usual but never kept. A vector has no
    links if it is null or zero, or has a null or non-finite component. Valid vectors are compared
    only with those of the same dimension. Other columns are ignored, and empty input gives empty
    output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    rows = embeddings.select(
        col(id_col).alias("vec_id"), col(vector_col).alias("vector")
    )
    distinct = materialize(
        rows.where(is_valid_vector(col("vector")))
        .groupBy("vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    counts_by_dimension = [
        _count_links(vectors, count, threshold, settings, subspace_width)
        for _, vectors, count in split_by_dimension(distinct)
        if count > 1
    ]
    empty_counts = distinct.selectExpr("node", "node AS root", "copies AS links").limit(
        0
    )
    link_counts = reduce(DataFrame.union, counts_by_dimension or [empty_counts])
    components = connected_components(link_counts.select("node", "root"))
    degrees = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
    linked = (
        distinct.join(degrees, "node", "left")
        .join(components, "node", "left")
        .withColumns({"root": coalesce("root", "node"), "links": zeroifnull("links")})
        .where("links > 0 OR copies > 1")
    )
    min_ids = allow_skew_join(
        linked.groupBy("root").agg(F.min("vec_id").alias("smallest"))
    )
    groups = linked.join(min_ids, "root").selectExpr(
        "vector", "links + copies - 1 AS n", "smallest"
    )
    component_id = coalesce("smallest", "vec_id")
    return rows.join(groups.hint("merge"), "vector", "left").select(
        "vec_id",
        zeroifnull("n").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _count_links(
    distinct: DataFrame,
    count: int,
    threshold: float,
    settings: InvertedListSettings,
    subspace_width: int,
) -> DataFrame:
    """Return ``(node, root, links)``: each node's local root and linked row count, per tile."""
    unit_vectors, _ = normalise_vectors(
        matrix(sample(distinct, count, settings.sample_rows)["vector"])
    )
    quantiser = Quantiser.fit(unit_vectors, settings.lists_for(count), subspace_width)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            batches, max(len(quantiser.centroids), _CODEBOOK_SIZE)
        ):
            yield quantiser.code(_cosine_to_distance(threshold), batch)

    encoded = arrow_udf(encode_batches, _ENCODED_SCHEMA)("vector").alias("coded")
    common_cols = ("node", "vector", "copies")
    index = materialize(
        distinct.select(*common_cols, encoded).select(*common_cols, "coded.*")
    )
    probes = index.select(*common_cols, "home", explode("probes").alias("list"))
    members = index.select(
        *common_cols, "probes", "codes", "error", col("home").alias("list")
    )
    compare = partial(_link_tile, quantiser, threshold)
    return materialize(
        compare_in_tiles(
            probes, members, compare, _LINK_COUNT_SCHEMA, settings.tile_rows
        )
    )


def _link_tile(
    quantiser: Quantiser, threshold: float, probes: pa.Table, members: pa.Table
) -> dict:
    """Compute the link counts and local roots for one tile.

    Rows are indexed members first, then probes. Each pair is counted in only one tile: if both
    vectors probe the other's list, it is the tile in which the smaller node is the probe.
    """
    combined = pa.concat_tables(
        side.select(["node", "vector", "copies"]) for side in (members, probes)
    )
    nodes = combined["node"].to_numpy()
    copies = combined["copies"].to_numpy()
    unit_vectors, _ = normalise_vectors(matrix(combined["vector"]))
    codes = Ragged.of(members["codes"].combine_chunks()).values.reshape(
        len(members), -1
    )
    max_sq_dist = (
        _cosine_to_distance(threshold) + members["error"].to_numpy()
    ) ** 2 + _ROUNDING_TOLERANCE
    max_sq_dist = max_sq_dist.astype(np.float32)[:, None]
    assigned_lists = probes["home"].to_numpy()
    probed_lists = members["probes"]
    probe_mask = np.zeros((len(members), len(quantiser.centroids)), bool)
    probe_mask[
        pc.list_parent_indices(probed_lists).to_numpy(),
        pc.list_flatten(probed_lists).to_numpy(),
    ] = True

    link_counts = np.zeros(len(combined), np.int64)
    roots = np.arange(len(combined))
    for start in range(len(members), len(combined), _PROBE_BATCH_SIZE):
        batch = unit_vectors[start : start + _PROBE_BATCH_SIZE]
        candidates = (
            quantiser.table_distances(members["list"][0].as_py(), codes, batch)
            <= max_sq_dist
        )
        rows = np.flatnonzero(candidates.any(axis=1))
        columns = np.flatnonzero(candidates.any(axis=0))
        candidates = candidates[rows][:, columns]
        columns = columns + start
        mutual = probe_mask[rows][:, assigned_lists[columns - len(members)]]
        candidates &= ~mutual | (nodes[columns] < nodes[rows, None])
        candidates &= unit_vectors[rows] @ unit_vectors[columns].T >= threshold
        left, right = np.nonzero(candidates)
        left, right = rows[left], columns[right]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = find_local_roots(len(combined), roots[left], roots[right])[roots]
    return {
        "node": nodes[link_counts > 0],
        "root": nodes[roots[link_counts > 0]],
        "links": link_counts[link_counts > 0],
    }


def _cosine_to_distance(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold)


def _split_subspaces(residuals: np.ndarray, width: int) -> list[np.ndarray]:
    subspaces = np.split(residuals, range(width, residuals.shape[1], width), axis=1)
    return [subspace.astype(np.float32) for subspace in subspaces]
