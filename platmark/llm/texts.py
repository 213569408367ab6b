"""Executor-side text utilities: size-bounded blocks and vectorised word splitting.

Words stay in Arrow and NumPy arrays to avoid creating a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from platmark.llm.ragged import Ragged, iter_row_slices

BLOCK_BYTES = 2 * 2**20
HASH_SEED = 42
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# A word is a run of bytes of the same nonzero class. This table splits on ASCII whitespace only.
NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few blocks, unless the session already sets a byte limit.

    Spark's default is up to 64 MB per batch, and an executor keeps several copies off-heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, 4 * BLOCK_BYTES)


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Group whole texts into blocks of at most ``max_bytes``; an oversized text gets its own."""
    return (
        texts[row_slice]
        for row_slice in iter_row_slices(Ragged.of(texts).offsets, max_bytes)
    )


def block_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = BLOCK_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to one block at a time to bound memory usage."""

    def apply_per_block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, blocks(batch, max_bytes))

    return arrow_udf(apply_per_block, return_type)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def split_words(
    texts: pa.Array, class_table: bytes = NON_WHITESPACE_TABLE
) -> tuple[pa.Array, Ragged]:
    """Split a block of texts into dictionary-encoded words.

    Return the distinct words as bytes, and each text as indices into that dictionary.
    """
    text_bytes = Ragged.of(texts)
    byte_classes = translate(text_bytes.values, class_table)
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_bytes.offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[run_offsets[:-1]])
    words = (
        Ragged(text_bytes.values, run_offsets)
        .to_binary()
        .take(word_runs)
        .dictionary_encode()
    )
    offsets = np.searchsorted(run_offsets[word_runs], text_bytes.offsets)
    return words.dictionary, Ragged(words.indices.to_numpy(), offsets)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Lowercase ASCII letters, then apply ``split_words``."""
    return split_words(pc.ascii_lower(texts))


def hash_values(values: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 of each byte string, with the same seed as Spark's ``xxhash64``."""
    strings = values.to_numpy(zero_copy_only=False)
    digests = map(xxhash.xxh64_intdigest, strings, repeat(HASH_SEED))
    return np.fromiter(digests, np.uint64, len(values))


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or ``len(value_set)`` if it is missing."""
    return pc.index_in(values, value_set).fill_null(len(value_set)).to_numpy()
