"""Test SimHash, bit-sliced search and connected components against brute-force references."""

import numpy as np
import pandas as pd
import pytest
import xxhash

from platmark.llm import queries
from platmark.llm.bit_slices import find_close_pairs
from platmark.llm.components import connected_components, find_local_roots
from platmark.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    fingerprint_links,
    simhash_groups,
)
from platmark.runtime import create_local_dataframe
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_connected_components,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(text)
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within_hamming_radius(fingerprints, radius=3):
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius


def generate_clustered_fingerprints(count, num_clusters, max_flips):
    """Generate fingerprints that differ from a random cluster centre by up to ``max_flips`` bits."""
    rng = np.random.default_rng(count)
    fingerprints = rng.integers(2**64, size=num_clusters, dtype=np.uint64)[
        np.arange(count) % num_clusters
    ]
    for _ in range(max_flips):
        fingerprints ^= rng.integers(2, size=count, dtype="u8") << rng.integers(
            64, size=count, dtype="u8"
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_search_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(700, 3, 6)
    stops = np.repeat([1, 64, 65, 300, 700], [1, 63, 1, 235, 400])
    actual = [
        pair
        for batch in find_close_pairs(fingerprints, stops, radius)
        for pair in zip(*batch)
    ]
    expected = np.triu(within_hamming_radius(fingerprints, radius), 1) & (
        np.arange(700) < stops[:, None]
    )
    assert sorted(actual) == list(zip(*np.nonzero(expected)))


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = np.unique(generate_clustered_fingerprints(900, 2, 4))
    df = create_local_dataframe(
        spark, zip(fingerprints.view(np.int64)), "fingerprint long"
    )
    edges = fingerprint_links(df, SimHashSettings(bucket_rows=100)).toPandas()
    endpoints = (
        fingerprints.searchsorted(edges[column].to_numpy().view(np.uint64))
        for column in edges
    )
    expected = find_connected_components(
        within_hamming_radius(fingerprints), range(len(fingerprints))
    )
    assert list(find_local_roots(len(fingerprints), *endpoints)) == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = np.random.default_rng(0)
    adjacency = np.zeros((300, 300), bool)
    chain = rng.permutation(100)
    edges = [*zip(chain, chain[1:]), *((150, n) for n in range(100, 200))]
    edges += map(tuple, rng.integers(200, 300, size=(70, 2)))
    adjacency[tuple(zip(*edges))] = True
    roots = enumerate(find_connected_components(adjacency | adjacency.T, range(300)))
    components_df = connected_components(
        create_local_dataframe(spark, edges * 2, "a long, b long")
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots if node != root]
    )


def test_assigns_fingerprints_and_components_to_edge_case_rows(odd_docs, no_docs):
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in EDGE_CASE_TEXTS], np.uint64
    )
    components = [1, 1, 1, 4, 5, 5, 5, 7, 7, None, -8, 9, 10]
    expected = zip(
        (doc_id for doc_id, _ in EDGE_CASE_TEXTS),
        fingerprints.view(np.int64).tolist(),
        components,
    )
    assert_rows_equal(simhash_groups(odd_docs), expected)
    assert (
        simhash_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_deduplication_keeps_one_row_per_group(spark):
    near_duplicates = [
        (20, f"{generate_text(10, 30_000)} more"),
        (None, "one"),
        (4, generate_text(7, 30) + " "),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, EDGE_CASE_TEXTS + near_duplicates)
    )
    expected = [
        EDGE_CASE_TEXTS[i] for i in (0, 3, 4, 8, 9, 10, 11, 12)
    ] + near_duplicates[2:]
    assert_rows_equal(deduplicated_df, documents(spark, expected))


def test_query_matches_brute_force(spark, data_dir):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    fingerprints = np.array(
        [reference_fingerprint(text) for text in docs.text], np.uint64
    )
    components = find_connected_components(
        within_hamming_radius(fingerprints), docs.doc_id
    )
    expected = zip(
        docs.doc_id, (f"{fingerprint:016x}" for fingerprint in fingerprints), components
    )
    assert_rows_equal(queries.simhash_components(spark, data_dir), expected)
