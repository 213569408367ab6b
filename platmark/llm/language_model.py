"""Score the log-likelihood of full documents with a recurrent language model of the corpus.

Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. The network
(``gru``) predicts the frequent words plus one rare-word class, whose probability is divided among
all other words by smoothed count. The model covers the same events as the unigram baseline that is
reported with it, so the difference between the two scores measures the gain from context.

Counting and training use every token. Documents are hash-partitioned into training rounds of
increasing size and, within a round, into shards. Each shard trains the network on its documents,
and Spark averages the results to initialise the next round.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from platmark.llm.gru import END_ID, Network
from platmark.llm.ragged import Ragged, rebatch_by_bytes
from platmark.llm.texts import BLOCK_BYTES, block_udf, blocks, lookup_indices
from platmark.llm.word_counts import SMOOTHING, WordCounts, count_tokens, split_tokens
from platmark.runtime import materialize

RARE_ID = 1

_ID_TYPE = "<u2"
_AVERAGING_CHUNK_SIZE = 2**14
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_known long, base double, score double, uncommon array<binary>"
)


@dataclass(frozen=True)
class LanguageSettings:
    """Model size and training hyperparameters.

    The network's vocabulary has up to ``modelled_words`` words that occur at least ``min_count``
    times, in about ``classes`` classes. Counts of the top ``common_words`` words are shipped with
    each task; all other counts are looked up with a join. A shard has about ``shard_tokens``
    tokens, provided that each round has between ``min_shards`` and ``max_shards`` shards.
    Backpropagation is truncated to ``window`` tokens. A shard batches up to ``lanes`` sequences,
    or fewer if needed to make ``min_updates`` Adagrad updates with learning rate ``rate`` and
    initial accumulator value ``damping``.
    """

    hidden: int = 16
    modelled_words: int = 4096
    min_count: int = 5
    classes: int = 32
    common_words: int = 2**18
    rounds: int = 4
    shard_tokens: int = 2**22
    min_shards: int = 4
    max_shards: int = 2048
    window: int = 16
    lanes: int = 384
    min_updates: int = 100
    rate: float = 0.2
    damping: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.modelled_words <= min(self.common_words, 2**16 - 2):
            raise ValueError(
                "the modelled words must be common ones, and fit in 16-bit ids"
            )


@dataclass(frozen=True)
class Lexicon:
    """Common tokens with their counts and network ids; a final entry covers all other tokens."""

    tokens: pa.Array
    counts: np.ndarray
    ids: np.ndarray
    frequencies: np.ndarray
    smoothed_total: float

    @classmethod
    def of(cls, word_counts: WordCounts, settings: LanguageSettings) -> Lexicon:
        """Build a lexicon from word counts.

        Ids are ``END_ID``, ``RARE_ID``, then words by count; ``frequencies`` are smoothed counts.
        """
        counts = np.append(word_counts.common["count"].to_numpy(), 0)
        n_modelled = min(
            int((counts[1:-1] >= settings.min_count).sum()), settings.modelled_words
        )
        ids = np.full(len(counts), RARE_ID, _ID_TYPE)
        ids[0], ids[1 : n_modelled + 1] = END_ID, np.arange(n_modelled) + 2
        smoothed = counts[: n_modelled + 1] + SMOOTHING
        frequencies = np.insert(
            smoothed,
            RARE_ID,
            max(word_counts.smoothed_total - smoothed.sum(), SMOOTHING),
        )
        tokens = word_counts.common["token"].combine_chunks()
        return cls(tokens, counts, ids, frequencies, word_counts.smoothed_total)

    def class_starts(self, n_classes: int) -> np.ndarray:
        """Return class boundaries that balance the total square-root frequency per class.

        Frequent words end up in small classes, which are cheap to evaluate.
        """
        cumulative = np.cumsum(np.sqrt(self.frequencies[2:]))
        boundaries = (
            np.searchsorted(
                cumulative, np.linspace(0, cumulative.max(initial=0), n_classes)[:-1]
            )
            + 2
        )
        return np.unique([END_ID, RARE_ID, *boundaries, len(self.frequencies)])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as network ids, serialised to bytes."""
        unique_tokens, tokens = split_tokens(texts)
        modelled_tokens = self.tokens[: len(self.frequencies) - 1]
        return tokens.through(
            self.ids[lookup_indices(unique_tokens, modelled_tokens)]
        ).to_binary()


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the token counts of its training corpus."""

    counts: WordCounts
    lexicon: Lexicon
    network: Network
    parameters: np.ndarray
    settings: LanguageSettings


def fit_language_model(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Count tokens and train on the full text of each row once, treating null text as empty.

    The result is independent of input partitioning. Empty input gives a model with no known words.
    """
    word_counts = count_tokens(docs.select(text_col), settings.common_words)
    lexicon = Lexicon.of(word_counts, settings)
    network = Network(settings.hidden, lexicon.class_starts(settings.classes))
    doc_hash = xxhash64(lit(settings.seed), id_col, text_col).alias("draw")
    ids = block_udf(lexicon.encode, "binary")(text_col).alias("ids")
    encoded_df = materialize(docs.select(doc_hash, ids))

    # Row 0 holds the parameters and row 1 the sums of their squared gradients.
    parameters = network.start(lexicon.frequencies, settings.seed)
    state = np.stack([parameters, np.full_like(parameters, settings.damping)])
    n_buckets = 2**settings.rounds - 1
    for round_size in (2**round_idx for round_idx in range(settings.rounds)):
        n_shards = math.ceil(
            word_counts.tokens * round_size / n_buckets / settings.shard_tokens
        )
        n_shards = min(max(n_shards, settings.min_shards), settings.max_shards)
        sharded_df = (
            encoded_df.where(
                pmod("draw", lit(n_buckets)).between(round_size - 1, 2 * round_size - 2)
            )
            .repartitionById(
                n_shards, pmod(xxhash64("draw"), lit(n_shards)).cast("int")
            )
            .sortWithinPartitions("draw")
        )
        train_fn = partial(_train_shard, network, settings, state)
        state = _average_shard_states(
            sharded_df.mapInArrow(train_fn, "part long, tokens long, state binary"),
            state,
        )
    return LanguageModel(word_counts, lexicon, network, state[0], settings)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score)`` per row, including duplicates.

    ``score`` is the log10 probability of the full text under the model, and ``base_score`` under
    the smoothed unigram baseline; ``n_known`` counts the tokens seen in training. Empty or null
    text is scored as a single end token, and the hidden state carries through text of any length.
    Null ids are preserved, other columns are ignored, and empty input gives empty output.

    Only uncommon words are shuffled for the join with their counts, so frequent words cause no skew.
    """
    score_fn = partial(
        _score_block, model.lexicon, model.network, model.parameters, model.settings
    )
    scores = block_udf(score_fn, _PARTIAL_SCORE_SCHEMA, 8 * BLOCK_BYTES)(
        text_col
    ).alias("scores")
    scored_df = docs.select(col(id_col).alias("doc_id"), scores).select(
        "doc_id", "scores.*"
    )
    scored_df = materialize(scored_df.withColumn("row", monotonically_increasing_id()))

    # The UDF scores uncommon words as unseen; those seen in training raise both scores equally.
    corrections_df = (
        scored_df.select("row", explode("uncommon").alias("token"))
        .join(model.counts.table.hint("merge"), "token")
        .groupBy("row")
        .agg(
            count("*").alias("n"),
            F.sum(log10(1 + col("count") / SMOOTHING)).alias("gain"),
        )
    )

    def add_correction(value_col: str, correction_col: str) -> Column:
        return col(value_col) + zeroifnull(correction_col)

    return scored_df.join(corrections_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        add_correction("n_known", "n").alias("n_known"),
        add_correction("base", "gain").alias("base_score"),
        add_correction("score", "gain").alias("score"),
    )


def _train_shard(
    network: Network,
    settings: LanguageSettings,
    start: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train one epoch on a shard in bounded batches, each split into equal-length sequences."""
    state, n_tokens = start.copy(), 0
    parameters, squared_grad_sums = state
    for batch in rebatch_by_bytes(batches, "ids", 4 * settings.shard_tokens):
        token_ids = Ragged.of(batch["ids"], _ID_TYPE).values.astype(np.int32)
        n_sequences = min(
            max(len(token_ids) // (settings.window * settings.min_updates), 1),
            settings.lanes,
        )
        padding = (0, -len(token_ids) % n_sequences)
        inputs = (
            np.pad(np.roll(token_ids, 1), padding, constant_values=END_ID)
            .reshape(n_sequences, -1)
            .T
        )
        targets = (
            np.pad(token_ids, padding, constant_values=-1).reshape(n_sequences, -1).T
        )
        hidden = np.zeros((n_sequences, network.hidden), np.float32)
        for offset in range(0, len(inputs), settings.window):
            window = slice(offset, offset + settings.window)
            _, grad, hidden = network.gradient(
                parameters, inputs[window], targets[window], hidden
            )
            squared_grad_sums += grad * grad
            parameters -= settings.rate * grad / np.sqrt(squared_grad_sums)
        n_tokens += len(token_ids)
    if n_tokens:
        offsets = np.append(np.arange(0, state.size, _AVERAGING_CHUNK_SIZE), state.size)
        columns = {
            "part": np.arange(len(offsets) - 1),
            "tokens": np.full(len(offsets) - 1, n_tokens),
        }
        yield pa.record_batch(
            columns | {"state": Ragged(state.ravel(), offsets).to_binary()}
        )


def _average_shard_states(states_df: DataFrame, prev_state: np.ndarray) -> np.ndarray:
    """Average the shard states, weighted by token count, with one group per state chunk."""

    def average_chunk(group):
        states = Ragged.of(group["state"].combine_chunks(), "f4").values.reshape(
            len(group), -1
        )
        mean = np.average(states, axis=0, weights=group["tokens"].to_numpy())
        return pa.table(
            {"part": group["part"][:1], "state": [mean.astype(np.float32).tobytes()]}
        )

    chunks = sorted(
        states_df.groupBy("part")
        .applyInArrow(average_chunk, "part long, state binary")
        .collect()
    )
    flat_state = np.frombuffer(b"".join(chunk.state for chunk in chunks), np.float32)
    return flat_state.reshape(prev_state.shape) if chunks else prev_state


def _score_block(
    lexicon: Lexicon,
    network: Network,
    parameters: np.ndarray,
    settings: LanguageSettings,
    texts: pa.Array,
) -> pa.Array:
    index_blocks, uncommon_tokens = [], []
    for block in blocks(texts, 2 * BLOCK_BYTES):
        unique_tokens, tokens = split_tokens(block)
        indices = tokens.through(lookup_indices(unique_tokens, lexicon.tokens))
        index_blocks.append(indices.to_binary())
        uncommon_tokens.append(
            tokens.where(indices.values == len(lexicon.tokens)).to_lists(unique_tokens)
        )
    indices = Ragged.of(pa.concat_arrays(index_blocks), "i4")

    def sum_per_document(entry_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entry_values[indices.values], indices.offsets[:-1])

    smoothed = lexicon.counts + SMOOTHING
    prob_given_id = np.where(
        lexicon.ids == RARE_ID, smoothed / lexicon.frequencies[RARE_ID], 1
    )
    ids = indices.through(lexicon.ids)
    log_likelihoods = network.log_likelihoods(
        parameters, ids, settings.window, settings.lanes
    )
    columns = {
        "n_tokens": indices.lengths(),
        "n_known": sum_per_document(np.minimum(lexicon.counts, 1)),
        "base": sum_per_document(np.log10(smoothed / lexicon.smoothed_total)),
        "score": log_likelihoods / math.log(10)
        + sum_per_document(np.log10(prob_given_id)),
        "uncommon": pa.concat_arrays(uncommon_tokens),
    }
    return pa.record_batch(columns).to_struct_array()
