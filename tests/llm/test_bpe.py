"""Test byte-level BPE against tiktoken, and incremental edits against full re-encoding."""

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from platmark.llm import bpe, queries
from platmark.llm.pieces import SPLIT_PATTERN, compute_piece_offsets
from platmark.llm.ragged import Ragged
from platmark.llm.vocabulary import Vocabulary
from platmark.runtime import create_local_dataframe
from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

EDGE_CASE_CHARS = " \n\t  \x85\x1c''strevmld1²é漢🙂.́"
BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def generate_random_texts(count, alphabet=EDGE_CASE_CHARS):
    rng = np.random.default_rng(0)
    samples = (rng.integers(len(alphabet), size=rng.integers(30)) for _ in range(count))
    return ["".join(alphabet[i] for i in sample) for sample in samples]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=14), max_size=4))
def test_pretokenization_matches_split_regex(vocabulary, texts):
    text_bytes = Ragged.of(pa.array(texts, pa.string()))
    pieces = (
        Ragged(text_bytes.values, compute_piece_offsets(text_bytes, vocabulary.kinds))
        .to_binary()
        .to_pylist()
    )
    assert pieces == [
        piece.encode() for t in texts for piece in regex.findall(SPLIT_PATTERN, t)
    ]


@pytest.mark.parametrize("count", [3, 400])
def test_prefix_table_stores_last_token_of_each_prefix(vocabulary, tokenizer, count):
    pieces = generate_random_texts(count, "aaeeinnrst")
    tables = vocabulary.last_tokens(Ragged.of(pa.array(pieces)))
    for row, piece in enumerate(pieces):
        prefixes = (piece[: end + 1] for end in range(len(piece)))
        assert list(tables[row]) == [
            tokenizer.encode_ordinary(prefix)[-1] for prefix in prefixes
        ]


def test_encode_decode_round_trips_edge_cases(spark, vocabulary, tokenizer):
    unicode_chars = [
        chr(codepoint)
        for codepoint in range(0, 0x110000, 97)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = [
        *generate_random_texts(500),
        *generate_random_texts(500, unicode_chars),
        generate_text(1, 400_000),
    ]
    rows = [*EDGE_CASE_TEXTS, *enumerate(texts)]
    result_df = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    expected_ids = [tokenizer.encode_ordinary(text or "") for _, text in rows]
    expected = [
        (doc_id, as_bytes(token_ids), len(token_ids), (text or "").encode(), "extra")
        for (doc_id, text), token_ids in zip(rows, expected_ids)
    ]
    assert_rows_equal(
        result_df.select("doc_id", "ids", "n_tokens", "decoded", "row"), expected
    )


def test_empty_input_returns_no_rows(no_docs, vocabulary):
    assert bpe.decode(bpe.encode(no_docs, vocabulary), vocabulary).collect() == []


@pytest.mark.parametrize("ids", [as_bytes([10**6]), b"abc"])
def test_decode_rejects_invalid_token_ids(spark, vocabulary, ids):
    with pytest.raises(Exception, match="not in the vocabulary|not a whole number"):
        bpe.decode(
            create_local_dataframe(spark, [(ids,)], "ids binary"), vocabulary
        ).collect()


def test_incremental_edits_match_full_rebuild(spark, vocabulary, tokenizer):
    rng = np.random.default_rng(1)
    texts = generate_random_texts(600)
    edits = [
        (a, *map(int, sorted(rng.integers(32, size=2))), b[:4])
        for a, b in zip(texts, texts[1:])
    ]
    edited_texts = [
        text[:start] + replacement + text[end:]
        for text, start, end, replacement in edits
    ]
    edits += [
        ("intern", None, None, "ational"),
        (None, None, None, None),
        ("we'l go", -3, None, "l"),
    ]
    edited_texts += ["international", "", "we'll go"]
    schema = (
        "text string, edit_start int, edit_end int, edit_text string, wanted string"
    )
    cases = [(*edit, text) for edit, text in zip(edits, edited_texts)]
    edits_df = create_local_dataframe(spark, cases, schema).coalesce(1)

    updated_df = bpe.apply_edits(
        bpe.build_prefix_tables(edits_df, vocabulary), vocabulary
    )
    rebuilt_df = bpe.build_prefix_tables(edits_df, vocabulary, "wanted")
    assert_rows_equal(
        updated_df.select("wanted", "last_tokens"),
        rebuilt_df.select("wanted", "last_tokens"),
    )
    expected = [
        (text, as_bytes(tokenizer.encode_ordinary(text))) for text in edited_texts
    ]
    assert_rows_equal(
        bpe.extract_token_ids(updated_df, vocabulary).select("wanted", "ids"), expected
    )


def test_edit_recomputes_only_nearby_entries(spark, vocabulary):
    edits = [
        (generate_text(1, 5_000), 9_000, 9_002, "xyz"),
        (generate_text(1, 5_000), None, None, "xyz"),
    ]
    edits_df = create_local_dataframe(
        spark, edits, "text string, edit_start int, edit_end int, edit_text string"
    )
    middle, appended = bpe.apply_edits(
        bpe.build_prefix_tables(edits_df, vocabulary), vocabulary
    ).collect()
    assert 3 <= middle.recomputed < 12 and appended.recomputed == 3


@pytest.mark.parametrize(
    "ranks",
    [{b"a": 0}, BYTE_VOCAB | {b"abc": 256}, BYTE_VOCAB | {b"abc": 256, b"ab": 257}],
)
def test_vocabulary_rejects_missing_bytes_and_invalid_merges(ranks):
    with pytest.raises(ValueError, match="256 bytes|two earlier tokens"):
        Vocabulary(ranks)


def test_query_matches_tiktoken(spark, small_dir, tokenizer):
    expected = []
    for row in pd.read_parquet(f"{small_dir}/documents.parquet").itertuples():
        ids = tokenizer.encode_ordinary(row.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (as_bytes(ids), row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert_rows_equal(queries.bpe_round_trip(spark, small_dir), expected)
