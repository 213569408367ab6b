"""Byte-level BPE: encoding, decoding, and exact incremental re-encoding after an edit.

Token ids are packed into one binary value per row as little-endian unsigned 32-bit integers. Every
operator is a narrow transformation (no shuffle) that preserves all rows, including duplicates, and
all other columns; existing columns named like an output are overwritten. A null text or id list is
treated as empty and has no tokens. Texts are never truncated, and ties between merges are resolved
leftmost first. Empty input yields empty output.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from platmark.llm.pieces import compute_piece_offsets
from platmark.llm.ragged import Ragged, concat_ranges
from platmark.llm.texts import block_udf
from platmark.llm.vocabulary import Vocabulary

ID_TYPE = "<u4"


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` for each full text. No string is treated as a special token."""
    encode_udf = block_udf(partial(encode_block, vocabulary), "binary")
    return _with_token_count(docs.withColumn("ids", encode_udf(text_col)))


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column. An out-of-vocabulary id fails the job.

    The result is binary because a token sequence may end inside a multi-byte character.
    """
    return encoded_df.withColumn(
        "decoded", block_udf(partial(_decode, vocabulary), "binary")(ids_col)
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in a single UDF, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode_block(vocabulary, texts)
        return pa.StructArray.from_arrays(
            [ids, _decode(vocabulary, ids)], ["ids", "decoded"]
        )

    result = block_udf(encode_and_decode, "ids binary, decoded binary")(text_col)
    return _with_token_count(
        docs.withColumns({"ids": result.ids, "decoded": result.decoded})
    )


def build_prefix_tables(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``last_tokens``: for each byte, the last token of the piece prefix ending at that byte.

    Use this representation for texts that will be appended to or edited. The text can be recovered
    from it, since each entry's token ends with the byte at that position.
    """

    def compute_last_tokens(texts: pa.Array) -> pa.Array:
        piece_ids, last_tokens = _build_piece_tables(vocabulary, texts)
        return piece_ids.expand(
            Ragged(last_tokens.values.astype(ID_TYPE), last_tokens.offsets)
        ).to_binary()

    return docs.withColumn(
        "last_tokens", block_udf(compute_last_tokens, "binary")(text_col)
    )


def apply_edits(prefix_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply one edit per row to ``last_tokens`` and add the number of ``recomputed`` entries.

    ``edit_text`` replaces ``text[edit_start:edit_end]``, using character offsets with Python slice
    semantics. A null start defaults to the end of the text (append), and a null end defaults to the
    edit's start (insert). The result equals the prefix table built from the edited text.
    """

    def edit_rows(*columns: pa.Array) -> pa.Array:
        rows = ([cell.as_py() for cell in row] for row in zip(*columns, strict=True))
        edited = [_apply_edit(vocabulary, *row) for row in rows]
        return pa.array(
            edited, pa.struct({"entries": pa.binary(), "recomputed": pa.int64()})
        )

    edit_udf = arrow_udf(edit_rows, "entries binary, recomputed long")
    result = edit_udf("last_tokens", "edit_start", "edit_end", "edit_text")
    return prefix_df.withColumns(
        {"last_tokens": result.entries, "recomputed": result.recomputed}
    )


def extract_token_ids(prefix_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the token ``ids`` recovered from each row's ``last_tokens``."""

    def extract_ids(last_tokens: pa.Array) -> pa.Array:
        return vocabulary.read_back(Ragged.of(last_tokens, ID_TYPE)).to_binary()

    return prefix_df.withColumn("ids", block_udf(extract_ids, "binary")("last_tokens"))


def encode_block(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Encode a batch of texts within a task, tokenizing each distinct piece only once."""
    piece_ids, last_tokens = _build_piece_tables(vocabulary, texts)
    return piece_ids.expand(vocabulary.read_back(last_tokens)).to_binary()


def _decode(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    return vocabulary.spell(Ragged.of(ids, ID_TYPE)).to_binary()


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn("n_tokens", expr("octet_length(ids) div 4"))


def _build_piece_tables(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[Ragged, Ragged]:
    """Return each text's dictionary-encoded pieces and the prefix table of each distinct piece."""
    text_bytes = Ragged.of(texts)
    piece_offsets = compute_piece_offsets(text_bytes, vocabulary.kinds)
    pieces = Ragged(text_bytes.values, piece_offsets).to_binary().dictionary_encode()
    piece_ids = Ragged(
        pieces.indices.to_numpy(), np.searchsorted(piece_offsets, text_bytes.offsets)
    )
    return piece_ids, vocabulary.last_tokens(Ragged.of(pieces.dictionary))


def _apply_edit(
    vocabulary: Vocabulary,
    prefix_table: bytes | None,
    start: int | None,
    end: int | None,
    replacement: str | None,
) -> tuple[bytes, int]:
    """Apply one edit and return the new prefix table and the number of recomputed entries.

    An entry is reused if its prefix starts at the same byte and does not overlap the edit.
    """
    old_tokens = np.frombuffer(prefix_table or b"", ID_TYPE)
    token_bytes = vocabulary.spellings
    text = (
        token_bytes.values[token_bytes.offsets[old_tokens + 1] - 1].tobytes().decode()
    )
    start = len(text) if start is None else start
    start, end, _ = slice(start, start if end is None else end).indices(len(text))
    head = text[:start].encode()
    tail = text[max(start, end) :].encode()
    data = np.frombuffer(head + (replacement or "").encode() + tail, np.uint8)
    old_lengths = _prefix_lengths(vocabulary, np.frombuffer(text.encode(), np.uint8))
    new_lengths = _prefix_lengths(vocabulary, data)

    tail_indices = np.arange(len(tail))
    tail_indices = tail_indices[
        new_lengths[len(data) - len(tail) :] <= tail_indices + 1
    ] - len(tail)
    unedited = np.concatenate([np.arange(len(head)), tail_indices])
    reusable = unedited[new_lengths[unedited] == old_lengths[unedited]]
    last_tokens = vocabulary.byte_ids[data]
    is_stale = np.ones(len(data), bool)
    last_tokens[reusable], is_stale[reusable] = old_tokens[reusable], False
    for position in np.flatnonzero(is_stale).tolist():
        vocabulary.settle(last_tokens, position, new_lengths.item(position))
    return last_tokens.astype(ID_TYPE).tobytes(), int(is_stale.sum())


def _prefix_lengths(vocabulary: Vocabulary, data: np.ndarray) -> np.ndarray:
    """Return, for each byte of a text, the length of its piece up to and including that byte."""
    piece_offsets = compute_piece_offsets(
        Ragged(data, np.array([0, len(data)])), vocabulary.kinds
    )
    return concat_ranges(np.diff(piece_offsets)) + 1
