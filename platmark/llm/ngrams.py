"""Convert texts to sparse vectors of hashed word n-grams."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from platmark.llm.ragged import Ragged
from platmark.llm.texts import hash_values, split_words, translate

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_REPEAT = np.uint64(1)
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode(),
    b"a" * 26 + b"A" * 26 + b"0" * 10,
)


def bucket_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """Hash each 64-bit key into one of ``2 ** bits`` buckets."""
    return (keys * _GOLDEN_RATIO_64 >> np.uint64(64 - bits)).view(np.int64)


def hashed_ngrams(
    texts: pa.Array, max_order: int, bits: int
) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct buckets and their values, for n-grams up to ``max_order`` words.

    Every n-gram is hashed twice: verbatim, and by word shape, which generalises to unseen words.
    ``Sale!!`` has the shape ``Aa!``, and a word that repeats the previous word gets a special
    shape. Each value is the square root of the bucket count divided by the word count, so long and
    short texts have vectors of similar norm.
    """
    unique_words, words = split_words(texts)
    doc_indices = words.owners()
    shape_hashes = ~_shape_hashes(unique_words)[words.values]
    shape_hashes[1:][
        (words.values[1:] == words.values[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    ] = _REPEAT

    doc_bucket_keys = []
    for unigrams in (hash_values(unique_words)[words.values], shape_hashes):
        ngrams = unigrams
        for offset in range(max_order):
            ngrams = (
                ngrams[:-1] * _GOLDEN_RATIO_64 + unigrams[offset:] if offset else ngrams
            )
            in_same_doc = doc_indices[offset:] == doc_indices[: len(ngrams)]
            doc_bucket_keys.append(
                (doc_indices[offset:] << bits | bucket_of(ngrams, bits))[in_same_doc]
            )
    unique_keys, counts = np.unique(np.concatenate(doc_bucket_keys), return_counts=True)
    rows = unique_keys >> bits
    buckets = (unique_keys & (2**bits - 1)).astype(np.int32)
    values = np.sqrt(counts / words.lengths()[rows]).astype(np.float32)
    return Ragged(buckets, np.searchsorted(rows, np.arange(len(words) + 1))), values


def _shape_hashes(words: pa.Array) -> np.ndarray:
    """Hash word shapes: drop non-ASCII bytes, map letters and digits to classes, collapse runs."""
    word_bytes = Ragged.of(words)
    word_bytes = word_bytes.where(word_bytes.values < 0x80)
    char_classes = translate(word_bytes.values, _WORD_SHAPE_TABLE)
    is_run_start = np.ones(len(char_classes) + 1, bool)
    is_run_start[1:-1] = char_classes[1:] != char_classes[:-1]
    is_run_start[word_bytes.offsets] = True
    shapes = (
        Ragged(char_classes, word_bytes.offsets)
        .where(is_run_start[:-1])
        .to_binary()
        .dictionary_encode()
    )
    return hash_values(shapes.dictionary)[shapes.indices.to_numpy()]
