"""Exact corpus-wide token counts, plus a bounded set of the most frequent to send to tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, octet_length

from platmark.functions.statistics import total
from platmark.llm.ragged import Ragged
from platmark.llm.texts import blocks, split_lowercase_words
from platmark.runtime import materialize

END_TOKEN = b""
SMOOTHING = 0.5

_MAX_COMMON_WORD_LENGTH = 64
_MAX_BUFFERED_WORDS = 2**19


@dataclass(frozen=True)
class WordCounts:
    """Token counts for a corpus.

    ``table`` holds the ``count`` of every ``token`` and grows with the corpus. ``common`` is a
    local subset: the end token, then the most frequent words by descending count.
    """

    table: DataFrame
    tokens: int
    distinct: int
    common: pa.Table

    @property
    def smoothed_total(self) -> float:
        """The sum of the smoothed counts, including one entry for all out-of-vocabulary words."""
        return self.tokens + SMOOTHING * (self.distinct + 1)


def split_tokens(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Tokenise with ``split_lowercase_words`` and append the end token to each text."""
    vocab, word_ids = split_lowercase_words(texts)
    token_ids = np.insert(word_ids.values, word_ids.offsets[1:], len(vocab))
    vocab_with_end = pa.concat_arrays([vocab, pa.array([END_TOKEN])])
    return vocab_with_end, Ragged(
        token_ids, word_ids.offsets + np.arange(len(word_ids) + 1)
    )


def count_tokens(texts: DataFrame, max_common: int) -> WordCounts:
    """Count all tokens in a text column, collecting at most ``max_common`` words to the driver."""
    partial_counts = texts.mapInArrow(_count_partition, "token binary, count long")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    is_end = col("token") == lit(END_TOKEN)
    num_tokens, num_end_tokens, num_distinct = counts.agg(
        total("count"), total("count", is_end), count("*")
    ).first()

    # Find the cutoff from the histogram of counts, which is small, to avoid sorting all the words.
    words = counts.where(octet_length("token").between(1, _MAX_COMMON_WORD_LENGTH))
    histogram = (
        words.groupBy("count").agg(count("*")).orderBy(desc("count")).limit(max_common)
    )
    frequencies, num_words = (
        column.to_numpy() for column in histogram.toArrow().columns
    )
    cutoff = int(frequencies[np.cumsum(num_words) > max_common].max(initial=0))
    top_words = words.where(col("count") > cutoff).orderBy(desc("count"), "token")
    top_words = top_words.limit(max_common).toArrow()
    end_row = pa.table(
        {"token": [END_TOKEN], "count": [num_end_tokens]}, top_words.schema
    )
    return WordCounts(
        counts,
        num_tokens,
        num_distinct,
        pa.concat_tables([end_row, top_words]).combine_chunks(),
    )


def _count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_counts: list[pa.Table] = []
    for batch in batches:
        for block in blocks(batch.column(0)):
            vocab, token_ids = split_tokens(block)
            buffered_counts.append(
                pa.table({"token": vocab, "count": np.bincount(token_ids.values)})
            )
            if sum(map(len, buffered_counts)) > _MAX_BUFFERED_WORDS:
                yield _merge_counts(buffered_counts)
                buffered_counts = []
    if buffered_counts:
        yield _merge_counts(buffered_counts)


def _merge_counts(counts: list[pa.Table]) -> pa.RecordBatch:
    combined = pa.concat_tables(counts)
    tokens = combined["token"].combine_chunks().dictionary_encode()
    totals = np.bincount(tokens.indices.to_numpy(), combined["count"].to_numpy())
    return pa.record_batch(
        {"token": tokens.dictionary, "count": totals.astype(np.int64)}
    )
