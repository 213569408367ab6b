"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., *Ad Click Prediction*, 2013) keeps two accumulators
per feature, ``z`` and ``n``, which give its weight in closed form; the L1 term leaves most weights
at exactly zero. Shards of the training set are trained in parallel, and their accumulators are
averaged after each round. Scoring is a map-only sparse dot product with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from platmark.llm.labelled import sample_labelled_examples
from platmark.llm.ngrams import hashed_ngrams
from platmark.llm.ragged import Ragged
from platmark.llm.texts import block_udf
from platmark.runtime import cached


@dataclass(frozen=True)
class QualitySettings:
    """Training hyperparameters. The model does not depend on how the input is partitioned.

    ``max_examples`` caps the labelled sample. ``shards`` and ``hash_bits`` determine how much data
    each round collects to the driver. ``rate`` and ``damping`` are the alpha and beta of the
    learning rate schedule.
    """

    max_examples: int = 20_000
    order: int = 2
    hash_bits: int = 18
    shards: int = 4
    rounds: int = 6
    rate: float = 1.0
    damping: float = 0.1
    l1: float = 0.02
    l2: float = 0.001


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray
    settings: QualitySettings

    def probability(self, text: Column | str) -> Column:
        """Return the probability of label 1. Empty or null text is scored by the intercept only."""
        return block_udf(self._probabilities, "double")(text)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        buckets, values = hashed_ngrams(
            texts, self.settings.order, self.settings.hash_bits
        )
        products = Ragged(self.weights[buckets.values] * values, buckets.offsets)
        return pa.array(_sigmoid(products.sums() + self.weights[-1]))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train a binary classifier on the texts and 0/1 labels from ``sample_labelled_examples``.

    With no examples all weights are zero, so every text scores 0.5 and passes the default filter.
    """
    examples = sample_labelled_examples(
        docs, labels, label_col, settings.max_examples, id_col, text_col
    )
    features = block_udf(
        partial(_vectorise_texts, settings), "buckets binary, amounts binary"
    )("text")
    shard_id = pmod(xxhash64("doc_id"), lit(settings.shards)).cast("int")
    train_df = (
        examples.repartitionById(settings.shards, shard_id)
        .sortWithinPartitions(xxhash64("doc_id"), "doc_id")
        .select(col("label").cast("double"), features.alias("vector"))
        .select("label", "vector.*")
    )
    state = np.zeros((2, 2**settings.hash_bits + 1))
    with cached(train_df):
        for _ in range(settings.rounds):
            shard_states = train_df.mapInArrow(
                partial(_train_shard, settings, state), "sums binary"
            ).collect()
            if not shard_states:
                break
            total = sum(
                np.frombuffer(row.sums, np.float32).astype(np.float64)
                for row in shard_states
            )
            state = total.reshape(state.shape) / len(shard_states)
    return QualityModel(compute_ftrl_weights(settings, *state), settings)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` and 0/1 ``predicted`` columns, replacing any existing ones with those names.

    The score depends only on the full, untruncated text, so duplicate rows get the same score and
    nulls in other columns have no effect. Null or empty text is scored by the intercept only, and
    a score of exactly 0.5 predicts 1. Empty input returns an empty DataFrame.
    """
    scored = docs.withColumn("score", model.probability(text_col))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def keep_good(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs.where(model.probability(text_col) >= threshold)


def compute_ftrl_weights(
    settings: QualitySettings, z: np.ndarray, n: np.ndarray
) -> np.ndarray:
    """Compute the weights that minimise the cumulative regularised loss.

    As in the paper, ``z`` is the adjusted gradient sum and ``n`` is the sum of squared gradients.
    """
    denominator = (settings.damping + np.sqrt(n)) / settings.rate + settings.l2
    return -np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0) / denominator


def update_ftrl_state(
    settings: QualitySettings,
    state: np.ndarray,
    indices: np.ndarray,
    values: np.ndarray,
    label: float,
) -> None:
    """Update the accumulators in place with one example. Feature ``indices`` must be unique."""
    z, n = state[0, indices], state[1, indices]
    weights = compute_ftrl_weights(settings, z, n)
    gradient = (_sigmoid((weights * values).sum()) - label) * values
    new_n = n + gradient**2
    state[0, indices] = (
        z + gradient - weights * (np.sqrt(new_n) - np.sqrt(n)) / settings.rate
    )
    state[1, indices] = new_n


def _train_shard(
    settings: QualitySettings, start: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train one epoch from state ``start`` and yield the new state, unless the shard is empty."""
    state = start.copy()
    intercept_index = start.shape[1] - 1
    num_examples = 0
    for batch in batches:
        labels, buckets, feature_values = batch.columns
        buckets = Ragged.of(buckets, "i4")
        feature_values = Ragged.of(feature_values, "f4")
        for row, label in enumerate(labels.to_pylist()):
            indices = np.append(buckets[row], intercept_index)
            values = np.append(feature_values[row], 1.0)
            update_ftrl_state(settings, state, indices, values, label)
        num_examples += len(batch)
    if num_examples:
        yield pa.record_batch({"sums": [state.astype(np.float32).tobytes()]})


def _vectorise_texts(settings: QualitySettings, texts: pa.Array) -> pa.Array:
    buckets, values = hashed_ngrams(texts, settings.order, settings.hash_bits)
    columns = [buckets.to_binary(), Ragged(values, buckets.offsets).to_binary()]
    return pa.StructArray.from_arrays(columns, ["buckets", "amounts"])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
