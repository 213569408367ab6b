"""Approximate nearest-neighbour search by inner product, for query sets that scale with the table.

Vectors are partitioned into inverted lists by direction. Queries are shuffled to the lists they
probe, so neither side is broadcast. The nearest lists are scanned first; the k-th best score found
there becomes the threshold for the remaining lists, letting the scan (``dimension_scan``) prune
most candidates early. The number of probes is calibrated against brute-force search on a sample of
the queries. Ties between duplicate vectors are resolved up front, so a large group of duplicates
costs no more to scan than a small one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from platmark.llm.dimension_scan import DimensionScan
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
from platmark.llm.ragged import Ragged
from platmark.operators.joins import measured
from platmark.runtime import materialize, create_local_dataframe

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

_HIT_SCHEMA = pa.schema(
    dict.fromkeys(["node", "query_id", "vec_id"], pa.int64()) | {"score": pa.float64()}
)
_FIRST_SHARE = 8


@dataclass(frozen=True)
class SearchSettings:
    """Settings that trade search cost against recall.

    Enough lists are probed to reach the target ``recall`` on ``trial_queries`` sampled queries.
    The scan reads ``block_width`` dimensions between pruning tests at the ``significance`` level.
    """

    recall: float = 0.97
    trial_queries: int = 128
    block_width: int = 16
    significance: float = 0.002


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: all valid vectors as ``(node, vec_id, vector, list)``, plus the centroids.

    Each vector dimensionality has its own centroids and inverted lists.
    """

    members: DataFrame
    centroids: Mapping[int, np.ndarray]
    settings: InvertedListSettings

    def part(self, dimensions: int) -> tuple[DataFrame, np.ndarray]:
        """Return the indexed vectors and centroids with the given dimensionality."""
        return (
            self.members.where(size("vector") == dimensions),
            self.centroids[dimensions],
        )


def build_index(
    embeddings: DataFrame,
    settings: InvertedListSettings = InvertedListSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Index every row, including duplicates. Other columns are ignored.

    A row is skipped if its id is null, or if its vector is null or zero, or has a null or
    non-finite component.
    """
    valid_df = _filter_valid_vectors(embeddings, id_col, vector_col)
    centroids, assigned_dfs = {}, []
    for dimensions, group_df, n_rows in split_by_dimension(valid_df):
        unit_vectors, _ = normalise_vectors(
            matrix(sample(group_df, n_rows, settings.sample_rows)["vector"])
        )
        centroids[dimensions] = k_means(
            unit_vectors, settings.lists_for(n_rows), points_each=128
        )
        assigned_dfs.append(
            group_df.withColumn("list", _assign_list(centroids[dimensions]))
        )
    if not assigned_dfs:
        return VectorIndex(valid_df.withColumn("list", lit(0)), centroids, settings)
    return VectorIndex(
        _with_node_ids(reduce(DataFrame.union, assigned_dfs)), centroids, settings
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the ``k`` largest inner products found for each query row, as ``RESULT_SCHEMA``.

    Scores are exact, in double precision, and ties go to the smaller ``vec_id``. Candidates are the
    vectors with the query's dimensionality, excluding rows with its own id; if there are fewer than
    ``k``, all are returned. A query that would be invalid for indexing returns no results, as does
    any query against an empty index. Duplicate query rows each get their own results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    empty_df = create_local_dataframe(queries.sparkSession, [], RESULT_SCHEMA)
    if not index.centroids:
        return empty_df
    index = replace(index, members=prune_duplicate_vectors(index.members, k))
    valid_df = materialize(_filter_valid_vectors(queries, id_col, vector_col))
    result_dfs = [
        _search_by_dimension(index, dimensions, group_df, k, settings)
        for dimensions, group_df, _ in split_by_dimension(valid_df)
        if dimensions in index.centroids
    ]
    return reduce(DataFrame.union, result_dfs or [empty_df])


def _search_by_dimension(
    index: VectorIndex,
    dimensions: int,
    queries: DataFrame,
    k: int,
    settings: SearchSettings,
) -> DataFrame:
    """Run ``search`` for ``(vec_id, vector)`` queries that all have the given ``dimensions``."""
    members, centroids = index.part(dimensions)
    n_lists = len(centroids)
    recalls = recall_by_probes(index, dimensions, queries, k, settings)
    n_probes = min(int(np.searchsorted(recalls, settings.recall)) + 1, n_lists)
    queries = _with_node_ids(
        queries.withColumn("route", _nearest_lists(centroids, n_probes))
    )
    scan = DimensionScan(
        dimensions, settings.block_width, settings.significance, index.settings.seed
    )

    def probe_lists(df: DataFrame, list_ids: Column) -> DataFrame:
        probes_df = df.select(
            "node", "vec_id", "vector", "floor", explode(list_ids).alias("list")
        )
        compare_fn = partial(_scan_tile, scan, k)
        return compare_in_tiles(
            probes_df, members, compare_fn, _HIT_SCHEMA, index.settings.tile_rows
        )

    n_initial = -(-n_probes // _FIRST_SHARE)
    initial_lists = F.slice("route", 1, n_initial)
    remaining_lists = F.slice("route", n_initial + 1, n_probes - n_initial)
    initial_hits = probe_lists(
        queries.withColumn("floor", lit(None).cast("double")), initial_lists
    )
    initial_hits = materialize(_top_k_hits(initial_hits, k))
    thresholds_df = initial_hits.where(col("rank") == k).selectExpr(
        "node", "score AS floor"
    )

    # A query with fewer than k candidates so far falls back to probing all other lists.
    all_other_lists = array_except(sequence(lit(0), lit(n_lists - 1)), initial_lists)
    next_lists = when(col("floor").isNull(), all_other_lists).otherwise(remaining_lists)
    remaining_hits = probe_lists(
        queries.join(thresholds_df, "node", "left"), next_lists
    )
    top_hits = _top_k_hits(initial_hits.drop("rank").unionByName(remaining_hits), k)
    return top_hits.select("query_id", "rank", "vec_id", "score")


def prune_duplicate_vectors(members: DataFrame, k: int) -> DataFrame:
    """Drop duplicate indexed vectors that cannot appear in any query's top ``k``.

    Duplicates tie, and ties go to the smaller id. One id can fill at most ``k`` ranks, and a query
    excludes only its own id, so keeping the first ``2 k`` duplicates leaves the results unchanged.
    """
    hashed_df = members.withColumn("mark", xxhash64("vector"))
    hot_keys_df = hashed_df.groupBy("mark").count().where(col("count") > 2 * k)
    hot_keys_df = materialize(hot_keys_df.select("mark"))
    if hot_keys_df.isEmpty():
        return members
    lookup_df = measured(hot_keys_df)
    duplicates_df = _top_n_per_group(
        hashed_df.join(lookup_df, "mark", "left_semi"),
        ["vector", "vec_id"],
        ["node"],
        k,
    )
    duplicates_df = _top_n_per_group(
        duplicates_df.drop("rank"), ["vector"], ["vec_id", "node"], 2 * k
    )
    unmatched_df = hashed_df.join(lookup_df, "mark", "left_anti").select(
        members.columns
    )
    return unmatched_df.union(materialize(duplicates_df.select(members.columns)))


def recall_by_probes(
    index: VectorIndex,
    dimensions: int,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> np.ndarray:
    """Estimate recall when ``(vec_id, vector)`` queries probe their 1, 2, ... nearest lists.

    Ground truth comes from comparing a bounded sample of the queries with every indexed vector of
    the same dimensionality, given by ``dimensions``.
    """
    members, centroids = index.part(dimensions)
    query_sample = sample(queries, queries.count(), settings.trial_queries)
    if not query_sample:
        return np.ones(len(centroids))
    query_ids = query_sample["vec_id"].to_numpy()
    query_vectors = matrix(query_sample["vector"])

    def brute_force_search(batches):
        for batch in batches:
            batch = batch.sort_by("vec_id")
            candidate_ids = batch["vec_id"].to_numpy()
            scores = query_vectors @ matrix(batch["vector"]).T
            scores[query_ids[:, None] == candidate_ids] = -np.inf
            kth_score = np.partition(scores, -min(k, len(batch)), axis=1)[
                :, [-min(k, len(batch))]
            ]
            is_tied = scores == kth_score
            rows, columns = np.nonzero(
                (scores > kth_score) | (is_tied & (is_tied.cumsum(axis=1) <= k))
            )
            matches = {
                "vec_id": candidate_ids[columns],
                "list": batch["list"].take(columns),
            }
            yield pa.record_batch(
                matches | {"node": rows, "score": scores[rows, columns]}
            )

    hits = members.mapInArrow(
        brute_force_search, "vec_id long, list int, node long, score double"
    )
    ground_truth = (
        _top_k_hits(hits.where(col("score") > -np.inf), k)
        .select("node", "list")
        .toArrow()
    )
    if not ground_truth:
        return np.ones(len(centroids))
    list_ranks = np.argsort(_rank_lists(centroids, query_vectors), axis=1)
    hit_list_ranks = list_ranks[
        ground_truth["node"].to_numpy(), ground_truth["list"].to_numpy()
    ]
    return np.cumsum(np.bincount(hit_list_ranks, minlength=len(centroids))) / len(
        hit_list_ranks
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        col(id_col).cast("long").alias("vec_id"), col(vector_col).alias("vector")
    )
    return vectors_df.where(col("vec_id").isNotNull() & is_valid_vector(col("vector")))


def _with_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``node`` id, materialized so that it stays stable across task retries."""
    return materialize(df.withColumn("node", monotonically_increasing_id()))


def _rank_lists(centroids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return all list ids for each vector, nearest centroid first."""
    distances = squared_distances(normalise_vectors(vectors)[0], centroids)
    return np.argsort(distances, axis=1, kind="stable").astype(np.int32)


def _assign_list(centroids: np.ndarray) -> Column:
    def find_nearest_list(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches, len(centroids)):
            yield pa.array(
                find_nearest_centroids(normalise_vectors(matrix(batch))[0], centroids),
                pa.int32(),
            )

    return arrow_udf(find_nearest_list, "int")("vector")


def _nearest_lists(centroids: np.ndarray, n_probes: int) -> Column:
    def select_probe_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches, len(centroids)):
            list_ids = _rank_lists(centroids, matrix(batch))[:, :n_probes]
            yield Ragged(
                list_ids.ravel(), np.arange(len(batch) + 1) * n_probes
            ).to_lists()

    return arrow_udf(select_probe_lists, "array<int>")("vector")


def _scan_tile(
    scan: DimensionScan, k: int, probes: pa.Table, members: pa.Table
) -> dict:
    queries, candidates = (
        scan.rotate(table["vec_id"].to_numpy(), matrix(table["vector"]))
        for table in (probes, members)
    )
    rows, ids, scores = scan.top(
        queries, probes["floor"].fill_null(-np.inf).to_numpy(), candidates, k
    )
    node_ids = probes["node"].to_numpy()[rows]
    return {
        "node": node_ids,
        "query_id": queries.ids[rows],
        "vec_id": ids,
        "score": scores,
    }


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring hits for each query."""
    return _top_n_per_group(hits, ["node"], [desc("score"), "vec_id"], k)


def _top_n_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column | str], n: int
) -> DataFrame:
    """Return each group's top ``n`` rows with their ``rank``. Spark also limits before shuffling."""
    rank = row_number().over(Window.partitionBy(keys).orderBy(order_by))
    return df.withColumn("rank", rank).where(col("rank") <= n)
