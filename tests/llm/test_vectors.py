"""Test nearest-neighbour search and embedding deduplication against brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest

from platmark.llm import queries
from platmark.llm.dimension_scan import DimensionScan
from platmark.llm.embedding_dedup import embedding_groups
from platmark.llm.inverted_lists import InvertedListSettings
from platmark.llm.neighbours import (
    SearchSettings,
    build_index,
    prune_duplicate_vectors,
    search,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_embeddings_df, find_connected_components

SMALL_TILES = InvertedListSettings(tile_rows=150)
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [1.0, 0.0, 0.0],
]


def generate_clustered_vectors(count, spread, dimensions=48):
    """Generate clustered vectors with varying norms, about a third of them in the first cluster."""
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(60, dimensions))[rng.integers(-30, 60, count).clip(0)]
    return (centres + spread * rng.normal(size=centres.shape)) * rng.uniform(
        1, 2, (count, 1)
    )


def recall(results, ids, vectors, k):
    """Return mean recall@k for ids divisible by 20, asserting exact scores and rank order."""
    recalls = []
    position_by_id = pd.Series(range(len(ids)), ids)
    assert set(results.query_id) == set(ids[ids % 20 == 0])
    for query_id, rows in results.sort_values("rank").groupby("query_id"):
        scores = pd.Series(vectors @ vectors[position_by_id[query_id]], ids).drop(
            query_id
        )
        assert (
            list(rows["rank"]) == [*range(1, k + 1)]
            and rows.score.is_monotonic_decreasing
        )
        assert list(rows.score) == pytest.approx(list(scores[rows.vec_id]), rel=1e-12)
        recalls.append(rows.vec_id.isin(scores.nlargest(k).index).mean())
    return np.mean(recalls)


def test_dimension_scan_prunes_distant_candidates_early_and_keeps_near_ones():
    vectors = generate_clustered_vectors(2_000, 0.3, dimensions=128)
    scan = DimensionScan(128, block_width=16, significance=0.002, seed=0)
    rotated = scan.rotate(np.arange(2_000), vectors)
    scores = vectors[:50] @ vectors.T
    thresholds = np.sort(scores, axis=1)[:, -10]
    rows, columns = scan.survivors(rotated[:50], thresholds, rotated)
    assert (
        np.sum(scores[rows, columns] >= thresholds[rows]) >= 0.99 * 500
        and len(rows) < 520
    )

    scan.limits[1:] = [1e9] * 7
    assert len(scan.survivors(rotated[:50], thresholds, rotated)[0]) < 0.2 * scores.size


def test_search_handles_skewed_inverted_lists_and_varying_norms(spark):
    vectors = generate_clustered_vectors(1_500, 0.7)
    df = make_embeddings_df(spark, enumerate(vectors))
    results = search(
        build_index(df, SMALL_TILES), df.where("vec_id % 20 = 0"), 10
    ).toPandas()
    assert recall(results, np.arange(1_500), vectors, 10) > 0.93


def test_search_handles_mixed_dimensions(spark):
    common = generate_clustered_vectors(200, 0.7)
    rare = generate_clustered_vectors(80, 0.7, dimensions=8)
    df = make_embeddings_df(spark, enumerate([*common, *rare]))
    query_df = df.where("vec_id % 20 = 0").union(
        make_embeddings_df(spark, [(900, [1.0, 2.0])])
    )
    results = search(build_index(df), query_df, 5).toPandas()
    assert recall(results[results.query_id < 200], np.arange(200), common, 5) > 0.93
    assert recall(results[results.query_id >= 200], np.arange(200, 280), rare, 5) > 0.93


def test_search_handles_invalid_vectors_and_null_or_duplicate_ids(spark):
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    df = make_embeddings_df(
        spark, [*rows, (None, [9.0, 0.0]), *enumerate(INVALID_VECTORS, start=10)]
    )
    results = search(build_index(df), df.where("vec_id = 0 OR vec_id >= 10"), 20)
    assert_rows_equal(
        results, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, -1.0), (0, 4, 4, -1.0)]
    )


def test_search_breaks_ties_between_duplicates_by_smallest_id(spark):
    df = make_embeddings_df(spark, [(399 - i, [0.1, 0.7, 0.3]) for i in range(400)])
    results = search(build_index(df, SMALL_TILES), df.where("vec_id = 1"), 3)
    assert_rows_equal(results.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])


def test_duplicate_vectors_are_pruned_before_scanning(spark):
    ids = [0] * 50 + [1, 1, *range(2, 350)]
    df = make_embeddings_df(
        spark, [*((vec_id, [0.6, 0.8]) for vec_id in ids), (900, [1.0, 0.0])]
    )
    index = build_index(df, SMALL_TILES)
    assert index.members.count() == len(ids) + 1
    scanned = prune_duplicate_vectors(index.members, 3).select("vec_id")
    assert_rows_equal(scanned, [(0,), (0,), (0,), (1,), (1,), (2,), (900,)])
    results = search(index, df.where("vec_id IN (0, 349)").distinct(), 3)
    expected = [(0, 1, 1), (0, 2, 1), (0, 3, 2), (349, 1, 0), (349, 2, 0), (349, 3, 0)]
    assert_rows_equal(results.select("query_id", "rank", "vec_id"), expected)


def test_search_probes_more_lists_when_candidates_are_insufficient(spark):
    vectors = generate_clustered_vectors(400, 0.7, dimensions=8)
    df = make_embeddings_df(spark, enumerate(vectors))
    low_recall = SearchSettings(recall=0.01)
    results = search(
        build_index(df), df.where("vec_id % 20 = 0"), 300, low_recall
    ).toPandas()
    assert recall(results, np.arange(400), vectors, 300) == 1


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])], [(1, [1.0])]])
def test_search_returns_empty_result_without_queries_or_candidates(spark, rows):
    df = make_embeddings_df(spark, rows)
    results = search(build_index(df), df.where("vec_id = 0"), 5)
    assert results.collect() == [] and results.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_nearest_neighbours_query_meets_recall_target(spark, large_dir):
    embeddings = pd.read_parquet(f"{large_dir}/embeddings.parquet")
    results = queries.nearest_neighbours(spark, large_dir).toPandas()
    vectors = np.stack(embeddings.embedding).astype(float)
    assert recall(results, embeddings.vec_id.to_numpy(), vectors, 20) > 0.93


def reference_duplicate_groups(ids, vectors, threshold=0.95):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    roots = find_connected_components(adjacency, ids)
    return [
        (key, int(n) - 1, root, key == root)
        for key, n, root in zip(ids, adjacency.sum(1), roots)
    ]


@pytest.mark.parametrize(("dimensions", "threshold"), [(48, 0.95), (5, 0.99)])
def test_pairs_near_the_similarity_threshold_are_counted_exactly_once(
    spark, dimensions, threshold
):
    vectors = generate_clustered_vectors(1_200, 0.26, dimensions)
    vectors = np.concatenate([vectors, vectors[:40], vectors[:20] * 3])
    groups = embedding_groups(
        make_embeddings_df(spark, enumerate(vectors)), threshold, SMALL_TILES
    )
    expected = reference_duplicate_groups(range(len(vectors)), vectors, threshold)
    assert_rows_equal(groups, expected)
    assert 100 < sum(is_kept for *_, is_kept in expected) < 1_100


def test_grouping_handles_invalid_vectors_and_null_or_duplicate_ids(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e298]),
        (None, [1e-300, -0.0]),
    ]
    invalid_rows = list(enumerate(INVALID_VECTORS * 2, start=10))
    groups = embedding_groups(
        make_embeddings_df(spark, [*rows, (3, [0.0, 1.0]), *invalid_rows])
    )
    duplicates_2d = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    duplicates_3d = [(16, 1, 16, True), (23, 1, 16, False)]
    singletons = [
        (key, 0, key, True)
        for key, _ in [(3, None), *invalid_rows]
        if key not in (16, 23)
    ]
    assert_rows_equal(groups, [*duplicates_2d, *duplicates_3d, *singletons])


def test_grouping_handles_mixed_dimensions(spark):
    common = generate_clustered_vectors(200, 0.26)
    rare = np.tile(generate_clustered_vectors(30, 0.26, dimensions=5), (2, 1))
    groups = embedding_groups(make_embeddings_df(spark, enumerate([*common, *rare])))
    assert_rows_equal(
        groups,
        reference_duplicate_groups(range(200), common)
        + reference_duplicate_groups(range(200, 260), rare),
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_grouping_handles_empty_or_null_input(spark, rows):
    assert_rows_equal(
        embedding_groups(make_embeddings_df(spark, rows)), [(1, 0, 1, True)] * len(rows)
    )


def test_embedding_components_query_matches_brute_force(spark, small_dir):
    embeddings = pd.read_parquet(f"{small_dir}/embeddings.parquet")
    expected = reference_duplicate_groups(
        embeddings.vec_id.tolist(), np.stack(embeddings.embedding).astype(float)
    )
    assert_rows_equal(queries.embedding_components(spark, small_dir), expected)
