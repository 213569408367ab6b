"""Test best-fit packing against a linear search and check that it round-trips exactly."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from platmark.llm import bpe, queries
from platmark.llm.packing import (
    SequenceLayout,
    best_fit_decreasing,
    pack,
    pack_texts,
    unpack,
    write_packed,
)
from platmark.runtime import create_local_dataframe
from tests.helpers import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns


def make_tokenized_df(spark, rows):
    serialized = [
        (doc_id, ids if ids is None else np.array(ids, "<u4").tobytes())
        for doc_id, ids in rows
    ]
    return with_conflicting_columns(
        create_local_dataframe(spark, serialized, "doc_id long, tokens binary")
    ).withColumn("ids", col("tokens"))


@pytest.mark.parametrize("capacity", [1, 2, 7, 64, 100])
def test_best_fit_decreasing_matches_linear_search(capacity):
    sizes = np.random.default_rng(capacity).integers(1, capacity + 1, 300)
    free_space = []
    for size in sorted(sizes, reverse=True):
        best_fit = min((space for space in free_space if space >= size), default=None)
        if best_fit is not None:
            free_space.remove(best_fit)
        free_space.append((best_fit or capacity) - size)
    sequence_ids, starts = best_fit_decreasing(sizes, capacity)
    assert sorted(capacity - np.bincount(sequence_ids, sizes)) == sorted(free_space)
    slot_counts = Counter(
        (seq_id, start + n)
        for seq_id, start, size in zip(sequence_ids, starts, sizes)
        for n in range(size)
    )
    assert (
        max(slot_counts.values()) == 1
        and max(offset for _, offset in slot_counts) < capacity
    )


def test_pack_matches_hand_computed_example(spark):
    layout = SequenceLayout(end_id=9, length=6)
    rows = [(1, [1] * 7), (2, [2] * 3), (3, [3] * 2)]
    packed = pack(make_tokenized_df(spark, rows).coalesce(1), layout).toArrow()
    assert layout.matrix(packed["input_ids"]).tolist() == [
        [1] * 6,
        [2, 2, 2, 9, 1, 9],
        [3, 3, 9, 9, 9, 9],
    ]
    assert layout.matrix(packed["position_ids"])[1:].tolist() == [
        [0, 1, 2, 3, 0, 1],
        [0, 1, 2, 0, 0, 0],
    ]
    assert packed["cu_seqlens"].to_pylist() == [[0, 6], [0, 4, 6], [0, 3]]
    assert packed["doc_ids"].to_pylist() == [[1], [2, 1], [3]]
    assert packed["doc_offsets"].to_pylist() == [[0], [0, 6], [0]]
    assert packed["n_tokens"].to_pylist() == [6, 6, 3]


@pytest.mark.parametrize(
    "layout", [SequenceLayout(999, 8, pool_tokens=40), SequenceLayout(70_000, 16)]
)
def test_pack_unpack_round_trips_edge_cases(spark, tmp_path, layout):
    rows = [(1, None), (2, []), (None, [5]), (3, [1, 2]), (3, [1, 2]), (4, range(900))]
    rows += [(10 + length, range(length)) for length in (6, 7, 8, 9, 15, 16)]
    stored_df = write_packed(
        pack(make_tokenized_df(spark, rows).coalesce(2), layout),
        str(tmp_path / "packed"),
    )
    expected = []
    for doc_id, ids in rows:
        terminated_ids = np.array([*(ids or ()), layout.end_id], layout.dtype)
        offsets = range(0, len(terminated_ids), layout.length)
        expected += [
            (doc_id, offset, terminated_ids[offset : offset + layout.length].tobytes())
            for offset in offsets
        ]
    assert_rows_equal(unpack(stored_df, layout), expected)
    assert stored_df.select("shard", "sequence").distinct().count() == stored_df.count()


def test_pack_texts_matches_encode_then_pack(odd_docs, vocabulary):
    layout = SequenceLayout(vocabulary.size, 64)
    assert_rows_equal(
        pack_texts(odd_docs, vocabulary, layout),
        pack(bpe.encode(odd_docs, vocabulary), layout),
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        write_packed(
            pack(make_tokenized_df(spark, []), SequenceLayout(9)), f"{tmp_path}/packed"
        ).collect()
        == []
    )


def test_pack_rejects_token_id_above_end_id(spark):
    with pytest.raises(Exception, match="larger than the end id"):
        pack(make_tokenized_df(spark, [(1, [70_000])]), SequenceLayout(9)).collect()


def test_query_packs_all_tokens_with_little_padding(
    spark, small_dir, vocabulary, tokenizer
):
    layout = SequenceLayout(vocabulary.size)
    sequences_df = queries.packed_sequences(spark, small_dir)
    segments = unpack(sequences_df, layout).toPandas().sort_values("doc_offset")
    ids_by_doc = segments.groupby("doc_id").ids.agg(b"".join)
    for row in pd.read_parquet(f"{small_dir}/documents.parquet").itertuples():
        ids = np.frombuffer(ids_by_doc[row.doc_id], layout.dtype).tolist()
        assert ids == [*tokenizer.encode_ordinary(row.text), layout.end_id]
    assert sequences_df.toPandas().n_tokens.mean() > 0.98 * layout.length
