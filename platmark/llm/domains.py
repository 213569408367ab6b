"""A domain classifier: naive Bayes on hashed words, trained on a labelled table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, array_position, col, explode, lit

from platmark.llm.labelled import sample_labelled_examples
from platmark.llm.ngrams import bucket_of
from platmark.llm.ragged import Ragged
from platmark.llm.texts import block_udf, hash_values, split_lowercase_words


@dataclass(frozen=True)
class DomainSettings:
    """Domain classifier settings. ``max_examples`` bounds the labelled sample.

    Words are not independent, so naive Bayes is overconfident on long texts. A text's log
    likelihood is therefore scaled to at most ``evidence_words`` times its per-word mean, so a
    mixed-domain text retains probability in each of its domains. ``smoothing`` is the weight of
    the background word distribution mixed into each domain's own.
    """

    max_examples: int = 20_000
    hash_bits: int = 16
    smoothing: float = 0.05
    evidence_words: int = 4


@dataclass(frozen=True)
class DomainModel:
    """Each domain's log prior and per-bucket log likelihood ratios against the background."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_ratios: np.ndarray
    settings: DomainSettings

    def memberships(self, text: Column | str) -> Column:
        """Return a struct of ``n_words`` and ``posteriors``. An empty text gets the priors."""

        def classify_batch(texts: pa.Array) -> pa.Array:
            lengths, posteriors = self.classify(texts)
            posterior_rows = Ragged(
                posteriors.ravel(), np.arange(len(texts) + 1) * len(self.domains)
            )
            return pa.StructArray.from_arrays(
                [lengths, posterior_rows.to_lists()], ["n_words", "posteriors"]
            )

        return block_udf(classify_batch, "n_words long, posteriors array<double>")(text)

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Compute word counts and a text-by-domain posterior matrix for a batch within one task."""
        buckets = _hash_words_to_buckets(self.settings.hash_bits, texts)
        lengths = buckets.lengths()
        text_indices = buckets.owners()
        totals = [
            np.bincount(text_indices, row[buckets.values], len(texts))
            for row in self.log_ratios
        ]
        evidence_scale = np.minimum(
            self.settings.evidence_words / np.maximum(lengths, 1), 1
        )
        scores = (np.array(totals) * evidence_scale).T + self.log_priors
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return lengths, exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    settings: DomainSettings = DomainSettings(),
    label_col: str = "domain",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DomainModel:
    """Fit a classifier for ``domains`` on the texts from ``sample_labelled_examples``.

    Other labels are ignored. A domain without examples gets zero probability, unless there are no
    examples at all, in which case every text gets uniform posteriors.
    """
    known_labels = labels.where(col(label_col).isin(*domains))
    examples = sample_labelled_examples(
        docs, known_labels, label_col, settings.max_examples, id_col, text_col
    )
    n_buckets = 2**settings.hash_bits
    word_buckets = block_udf(partial(_bucket_lists, settings.hash_bits), "array<long>")(
        "text"
    )

    # Append a sentinel bucket to every example so the same aggregation counts the examples.
    occurrences = examples.select(
        (array_position(lit(list(domains)), col("label")) - 1).alias("domain"),
        array_append(word_buckets, n_buckets).alias("buckets"),
    ).select("domain", explode("buckets").alias("bucket"))
    domain, bucket, count = (
        occurrences.groupBy("domain", "bucket").count().toArrow().columns
    )
    counts = np.zeros((len(domains), n_buckets + 1))
    counts[domain.to_numpy(), bucket.to_numpy()] = count.to_numpy()

    word_counts = counts[:, :n_buckets]
    doc_counts = counts[:, n_buckets]
    probs = word_counts / np.maximum(word_counts.sum(axis=1, keepdims=True), 1)
    ratios = np.divide(
        probs, probs.mean(axis=0), out=np.ones_like(probs), where=probs.any(axis=0)
    )
    log_ratios = np.log(settings.smoothing + (1 - settings.smoothing) * ratios)
    with np.errstate(divide="ignore"):
        log_priors = np.log(doc_counts) if doc_counts.any() else doc_counts
    return DomainModel(tuple(domains), log_priors, log_ratios, settings)


def _hash_words_to_buckets(bits: int, texts: pa.Array) -> Ragged:
    vocabulary, words = split_lowercase_words(texts)
    return words.through(bucket_of(hash_values(vocabulary), bits))


def _bucket_lists(bits: int, texts: pa.Array) -> pa.Array:
    return _hash_words_to_buckets(bits, texts).to_lists()
