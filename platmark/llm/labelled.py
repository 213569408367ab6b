"""Bounded, deterministic sampling of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, pmod, xxhash64

_EXTRA_SAMPLE_IDS = 100


def in_fold(n_folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """Return whether the id string's CRC-32 modulo ``n_folds`` is ``fold``; false for a null id."""
    return (crc32(col(id_col).cast("string").cast("binary")) % n_folds).eqNullSafe(fold)


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return at most ``max_examples`` rows of ``(doc_id, label, text)``, sampled by id hash.

    Null ids, null labels and ids with conflicting labels are dropped. Documents are deduplicated
    by id, keeping the first text in sort order. A null text is treated as empty. Only the sampled
    ids are broadcast, and only their texts are shuffled.
    """
    join_key = col(id_col).alias("doc_id")
    texts = docs.select(join_key, coalesce(text_col, lit("")).alias("text"))
    valid_labels = labels.select(join_key, col(label_col).alias("label")).dropna()

    # Pre-filter at the scans so only about twice the requested ids are shuffled and sorted.
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(valid_labels.count(), 1)))
    is_candidate = hash_bucket < 2 * max_examples + _EXTRA_SAMPLE_IDS
    candidates = (
        valid_labels.where(is_candidate)
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .join(
            docs.select(join_key).where(is_candidate).distinct(), "doc_id", "left_semi"
        )
        .select("doc_id", "label")
        .orderBy(hash_bucket, "doc_id")
    )
    examples = texts.join(broadcast(candidates.limit(max_examples)), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
