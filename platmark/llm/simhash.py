"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated first, so a group of exact duplicates costs one row. Two fingerprints
within Hamming distance ``radius`` match on at least one of any ``radius + 1`` disjoint bit masks,
so they share a bucket keyed by those bits. Oversized buckets are split recursively in the same way,
on the bits that still vary within them, which bounds bucket size without losing any matches.
Buckets are searched on bit planes (``bit_slices``), and emit a spanning forest of their edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
)

from platmark.llm.bit_slices import find_close_pairs
from platmark.llm.components import connected_components, find_local_roots
from platmark.llm.ragged import concat_ranges
from platmark.llm.texts import block_udf, hash_values, split_lowercase_words
from platmark.operators.joins import measured, allow_skew_join
from platmark.runtime import materialize


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle size in words, and the maximum Hamming distance between matching fingerprints.

    ``bucket_rows`` caps the number of rows compared in one bucket; it does not affect results.
    """

    shingle_words: int = 3
    radius: int = 3
    bucket_rows: int = 2**14

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 <= self.radius < self.bucket_rows.bit_length()
        ):
            raise ValueError(
                "a shingle needs a word, and a bucket room for 2 ** radius rows"
            )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting repeats.
    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words``
    forms a single shingle, and a text that is null or has no words gets fingerprint 0.
    """
    return block_udf(partial(_compute_fingerprints, shingle_words), "long")(text)


def simhash_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row, including duplicates.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all
    its ids are null. Texts are never truncated, and those that are null or have no words are
    matched like any other. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    doc_fingerprints, canonical = _compute_components(docs, settings, id_col, text_col)
    component_ids = canonical.select(
        "fingerprint", col("winner.doc_id").alias("component_id")
    )
    return doc_fingerprints.join(component_ids, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one canonical row per ``simhash_groups`` component, with all its columns unchanged.

    The row with the smallest id is kept, with nulls last. Ties are broken by the smallest
    fingerprint, and then arbitrarily.
    """
    doc_fingerprints, canonical = _compute_components(docs, settings, id_col, text_col)
    canonical_keys = canonical.where("fingerprint = winner.fingerprint").select(
        "winner.*"
    )
    flagged_ids = doc_fingerprints.select("doc_id", lit(False).alias("won")).union(
        canonical_keys.select("doc_id", lit(True))
    )
    id_status = flagged_ids.groupBy("doc_id").agg(
        (count_if(~col("won")) > 1).alias("shared"), bool_or("won").alias("won")
    )
    excluded_ids = materialize(id_status.where("shared OR NOT won"))
    aliased_docs = docs.alias("doc")
    same_id = col(f"doc.{id_col}").eqNullSafe(col("other.doc_id"))
    unambiguous_docs = aliased_docs.join(
        measured(excluded_ids.select("doc_id")).alias("other"), same_id, "left_anti"
    )
    ambiguous_ids = excluded_ids.where("won").select("doc_id")
    if ambiguous_ids.isEmpty():
        return unambiguous_docs

    # A non-unique id cannot identify the canonical row, so match on the fingerprint as well.
    candidates = aliased_docs.join(
        measured(ambiguous_ids).alias("other"), same_id, "left_semi"
    ).select(
        struct("*").alias("row"),
        _dedup_sort_key(
            col(id_col), fingerprint(text_col, settings.shingle_words)
        ).alias("winner"),
    )
    distinct_candidates = candidates.dropDuplicates(["winner"])
    resolved = distinct_candidates.join(
        canonical_keys.select(struct("*").alias("winner")), "winner", "left_semi"
    )
    return unambiguous_docs.union(resolved.select("row.*"))


def fingerprint_links(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return edges over distinct fingerprints that give the same components as all close pairs."""
    bucketed = _build_bounded_buckets(fingerprints.select("fingerprint"), settings)
    partitioned = bucketed.repartition("mask", "key").sortWithinPartitions(
        "mask", "key"
    )
    return partitioned.mapInArrow(
        partial(_link_close_pairs, settings.radius), "node long, root long"
    )


def _compute_components(
    docs: DataFrame, settings: SimHashSettings, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``(doc_id, fingerprint)`` per row and ``(fingerprint, winner)`` per fingerprint.

    ``winner`` is the sort key of the canonical row in the fingerprint's connected component.
    """
    fingerprint_col = fingerprint(text_col, settings.shingle_words)
    doc_fingerprints = materialize(
        docs.select(col(id_col).alias("doc_id"), fingerprint_col.alias("fingerprint"))
    )
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    components = connected_components(fingerprint_links(nodes, settings))
    with_roots = nodes.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    ).select("fingerprint", "doc_id", coalesce("root", "fingerprint").alias("root"))
    min_sort_key = F.min(_dedup_sort_key(col("doc_id"), col("fingerprint"))).alias(
        "winner"
    )
    canonical = with_roots.join(
        allow_skew_join(with_roots.groupBy("root").agg(min_sort_key)), "root"
    )
    return doc_fingerprints, canonical.select("fingerprint", "winner")


def _dedup_sort_key(doc_id: Column, fingerprint_col: Column) -> Column:
    return struct(
        doc_id.isNull().alias("nameless"),
        doc_id.alias("doc_id"),
        fingerprint_col.alias("fingerprint"),
    )


def _build_bounded_buckets(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Assign fingerprints to buckets, returning ``(mask, key, fingerprint)`` rows.

    Every pair within ``radius`` shares a bucket, and no bucket exceeds ``bucket_rows``.
    """
    unbucketed = fingerprints.selectExpr("fingerprint", "0L AS mask")
    pending = _explode_by_mask(unbucketed, lit(_round_robin_masks(settings.radius + 1)))
    completed = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = pending.groupBy("mask", "key").agg(
            count("*").alias("n"), varying_bits.alias("varying")
        )
        oversized = bucket_stats.where(col("n") > settings.bucket_rows)
        oversized = materialize(
            oversized.select("mask", "key", _varying_bit_masks(settings.radius + 1))
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, completed, pending)
        lookup = measured(oversized)
        completed.append(pending.join(lookup, ["mask", "key"], "left_anti"))
        rebucketed = _explode_by_mask(
            pending.join(lookup, ["mask", "key"]), col("parts")
        )
        pending = materialize(rebucketed.distinct())


def _explode_by_mask(df: DataFrame, masks: Column) -> DataFrame:
    """Explode each row over ``masks``, keying it on the bits of the new and existing masks."""
    exploded = df.select("mask", "fingerprint", explode(masks).alias("part"))
    return exploded.selectExpr(
        "mask | part AS mask", "fingerprint & (mask | part) AS key", "fingerprint"
    )


def _round_robin_masks(num_masks: int) -> np.ndarray:
    """Distribute all 64 bits round-robin across ``num_masks`` masks."""
    masks = [sum(1 << bit for bit in range(i, 64, num_masks)) for i in range(num_masks)]
    return np.array(masks, np.uint64).view(np.int64)


def _varying_bit_masks(num_masks: int) -> Column:
    """Distribute the bits set in ``varying`` round-robin across ``num_masks`` masks."""
    return expr(f"""
        transform(sequence(0, {num_masks - 1}), part -> aggregate(sequence(0, 63), 0L, (bits, bit) ->
            IF(bit_count(shiftrightunsigned(varying, bit)) % {num_masks} = part,
               bits | (varying & shiftleft(1L, bit)), bits)))""").alias("parts")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    vocabulary, word_ids = split_lowercase_words(texts)
    word_counts = word_ids.lengths()
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_starts = np.repeat(word_ids.offsets[:-1], shingle_counts) + concat_ranges(
        shingle_counts
    )
    text_ends = np.repeat(word_ids.offsets[1:], shingle_counts)
    words = vocabulary.take(word_ids.values)
    word_indices = (
        pa.array(shingle_starts + i, mask=shingle_starts + i >= text_ends)
        for i in range(shingle_words)
    )
    shingles = pc.binary_join_element_wise(
        *map(words.take, word_indices), b" ", null_handling="skip"
    )

    hashes = hash_values(shingles)
    nonempty_rows = np.flatnonzero(shingle_counts)
    offsets = (np.cumsum(shingle_counts) - shingle_counts)[nonempty_rows]
    fingerprints = np.zeros(len(word_ids), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat(hashes >> bit & 1, offsets)
        fingerprints[nonempty_rows] |= (
            2 * votes > shingle_counts[nonempty_rows]
        ).astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))


def _link_close_pairs(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fingerprints, bucket_starts in _iter_complete_buckets(batches):
        offsets = np.append(bucket_starts, len(fingerprints))
        bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in find_close_pairs(
            fingerprints.view(np.uint64), bucket_ends, radius
        ):
            roots = find_local_roots(
                len(nodes), roots[node_indices[left]], roots[node_indices[right]]
            )[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[non_roots], "root": nodes[roots[non_roots]]}
        )


def _iter_complete_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows on bucket boundaries, yielding ``(fingerprints, bucket_starts)``."""
    buffer = np.zeros((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        bucket_starts = np.append(
            0, np.flatnonzero((buffer[:2, 1:] != buffer[:2, :-1]).any(axis=0)) + 1
        )
        if len(bucket_starts) > 1:
            yield buffer[2, : bucket_starts[-1]], bucket_starts[:-1]
            buffer = buffer[:, bucket_starts[-1] :]
    if buffer.size:
        yield buffer[2], np.zeros(1, np.int64)
