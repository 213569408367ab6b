"""Pack token ids into training sequences using best-fit decreasing.

Concatenating documents and splitting at the sequence length fragments most of them. Here only
documents longer than a sequence are split, and all segments are bin-packed into sequences as
tightly as possible (Ding et al., *Fewer Truncations Improve Language Modeling*, 2024).

A few thousand documents are enough to fill sequences almost completely, so each task packs its own
partition in bounded batches, and no tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, substring

from platmark.llm.bpe import ID_TYPE, encode_block
from platmark.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    rebatch_by_bytes,
    concat_ranges,
)
from platmark.llm.texts import BLOCK_BYTES
from platmark.llm.vocabulary import Vocabulary

SEQUENCE_SCHEMA = (
    "shard int, sequence long, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)


@dataclass(frozen=True)
class SequenceLayout:
    """Layout of packed sequences. ``end_id`` terminates each document and is the largest id."""

    end_id: int
    length: int = 2048
    pool_tokens: int = 2**22

    def __post_init__(self):
        if self.length < 1 or self.pool_tokens < 1:
            raise ValueError("the sequence length and the pool must be positive")

    @property
    def dtype(self) -> str:
        """The narrowest little-endian unsigned type that holds every id and position."""
        return "<u2" if max(self.end_id, self.length - 1) < 2**16 else "<u4"

    def matrix(self, column: pa.ChunkedArray) -> np.ndarray:
        """Decode an ``input_ids`` or ``position_ids`` column to a matrix, one row per sequence."""
        return Ragged.of(column.combine_chunks(), self.dtype).values.reshape(
            -1, self.length
        )


def pack(
    encoded_df: DataFrame, layout: SequenceLayout, id_col: str = "doc_id"
) -> DataFrame:
    """Pack documents with ``ids`` from ``bpe.encode`` into sequences, one row per sequence.

    - ``shard`` and ``sequence`` identify the row, and ``n_tokens`` counts non-padding tokens.
    - ``input_ids`` and ``position_ids`` are matrix rows of ``layout.length`` values of type
      ``layout.dtype``. Positions restart with each segment; padding is ``end_id`` at position 0.
    - ``cu_seqlens`` holds the cumulative segment lengths, from 0 to ``n_tokens``.
    - ``doc_ids`` and ``doc_offsets`` give each segment's source document and offset within it.

    Packing is lossless: an empty or null document becomes a single end token, and duplicate rows
    and null ids are preserved. Segments of equal length are placed in input order. Other columns
    are ignored, and empty input gives no sequences. A token id above ``end_id`` fails the job.
    """
    input_df = encoded_df.select(col(id_col).cast("long").alias("doc_id"), "ids")
    return input_df.mapInArrow(partial(_pack_partition, layout), SEQUENCE_SCHEMA)


def pack_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    layout: SequenceLayout,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Fuse ``bpe.encode`` and ``pack``, using one Python worker per task instead of two."""

    def encode_and_pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": encode_block(vocabulary, batch["text"]),
                }
            )
            for batch in rebatch_by_bytes(batches, "text", BLOCK_BYTES)
        )
        return _pack_partition(layout, encoded_batches)

    input_df = docs.select(
        col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
    )
    return input_df.mapInArrow(encode_and_pack, SEQUENCE_SCHEMA)


def write_packed(sequences: DataFrame, path: str) -> DataFrame:
    """Write sequences to a new Parquet directory and return a DataFrame that reads them back.

    A trainer can read the files with Arrow and decode them with ``SequenceLayout.matrix``. For
    trainers that memory-map flat files, see ``token_files``.
    """
    sequences.write.parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def unpack(sequences: DataFrame, layout: SequenceLayout) -> DataFrame:
    """Return ``(doc_id, doc_offset, ids)`` for each segment.

    Concatenating a document's segments in offset order reconstructs it.
    """
    itemsize = np.dtype(layout.dtype).itemsize
    segments_df = sequences.select(
        "input_ids",
        "cu_seqlens",
        "doc_offsets",
        posexplode("doc_ids").alias("at", "doc_id"),
    )
    start, end = (col("cu_seqlens")[col("at") + shift] * itemsize for shift in (0, 1))
    return segments_df.select(
        "doc_id",
        col("doc_offsets")[col("at")].alias("doc_offset"),
        substring("input_ids", start + 1, end - start).alias("ids"),
    )


class CapacityTree:
    """Segment tree that indexes open sequences by free space for best-fit lookups."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._roomiest = [0] * (2 * self._first_leaf)
        self._waiting: dict[int, list[int]] = {}

    def put(self, seq_id: int, free_space: int) -> None:
        """Add a sequence that has room for ``free_space`` more tokens."""
        self._waiting.setdefault(free_space, []).append(seq_id)
        self._set_leaf(free_space, free_space)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the tightest fit for ``size`` as ``(seq_id, free_space)``, or None if nothing fits."""
        if self._roomiest[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._roomiest[2 * node] < size)
        free_space = node - self._first_leaf
        seq_id = self._waiting[free_space].pop()
        if not self._waiting[free_space]:
            self._set_leaf(free_space, 0)
        return seq_id, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        while node and self._roomiest[node] != value:
            self._roomiest[node] = value
            value = max(value, self._roomiest[node ^ 1])
            node = node // 2


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack items of size 1 to ``capacity``, returning their sequence ids and start offsets."""
    tree, n_sequences = CapacityTree(capacity), 0
    seq_ids, starts = np.zeros((2, len(sizes)), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = sizes.item(item)
        seq_id, free_space = tree.take(size) or (n_sequences, capacity)
        n_sequences = max(n_sequences, seq_id + 1)
        seq_ids[item], starts[item] = seq_id, capacity - free_space
        if free_space > size:
            tree.put(seq_id, free_space - size)
    return seq_ids, starts


def _pack_partition(
    layout: SequenceLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    n_written = 0
    for batch in rebatch_by_bytes(
        batches, "ids", layout.pool_tokens * np.dtype(ID_TYPE).itemsize
    ):
        packed_columns = _pack_pool(
            layout, batch["doc_id"], Ragged.of(batch["ids"], ID_TYPE)
        )
        n_rows = len(packed_columns["n_tokens"])
        key_columns = {
            "shard": np.full(n_rows, shard, np.int32),
            "sequence": n_written + np.arange(n_rows),
        }
        yield pa.record_batch(key_columns | packed_columns)
        n_written += n_rows


def _pack_pool(
    layout: SequenceLayout, doc_ids: pa.Array, token_ids: Ragged
) -> dict[str, pa.Array]:
    if token_ids.values.max(initial=0) > layout.end_id:
        raise ValueError(f"an id is larger than the end id {layout.end_id}")
    doc_lengths = token_ids.lengths() + 1
    n_segments = -(-doc_lengths // layout.length)
    doc_indices = np.repeat(np.arange(len(token_ids)), n_segments)
    doc_offsets = concat_ranges(n_segments) * layout.length
    sizes = np.minimum(doc_lengths[doc_indices] - doc_offsets, layout.length)
    seq_ids, starts = best_fit_decreasing(sizes, layout.length)

    # Prefill with the end id, which serves as both the end token and padding.
    input_ids = np.full((seq_ids.max() + 1, layout.length), layout.end_id, layout.dtype)
    position_ids = np.zeros_like(input_ids)
    positions = np.arange(layout.length, dtype=layout.dtype)
    for doc_idx, offset, size, row, start in np.c_[
        doc_indices, doc_offsets, sizes, seq_ids, starts
    ].tolist():
        segment = token_ids[doc_idx][offset : offset + size]
        input_ids[row, start : start + len(segment)] = segment
        position_ids[row, start : start + size] = positions[:size]

    order = np.lexsort((starts, seq_ids))
    bounds = lengths_to_offsets(np.bincount(seq_ids))
    ends = (starts + sizes)[order].astype(np.int32)
    rows = np.arange(len(bounds))
    return {
        "n_tokens": pa.array(ends[bounds[1:] - 1]),
        "input_ids": Ragged(input_ids.ravel(), rows * layout.length).to_binary(),
        "position_ids": Ragged(position_ids.ravel(), rows * layout.length).to_binary(),
        "cu_seqlens": Ragged(np.insert(ends, bounds[:-1], 0), bounds + rows).to_lists(),
        "doc_ids": Ragged(doc_indices[order], bounds).to_lists(doc_ids),
        "doc_offsets": Ragged(doc_offsets[order], bounds).to_lists(),
    }
