"""Small synthetic corpora and shared helpers for the tests."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platmark.runtime import create_local_dataframe

# Extra input columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted ids n_tokens decoded clauses fingerprint component_id rate copies row draw "
    "label node root key count vector list payload digest doc other winner members"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> str:
    """Generate sentences of synthetic words with Zipf-distributed frequencies."""
    rng = np.random.default_rng(seed)
    parts = syllables.split()
    word_ids = rng.zipf(1.2, num_words) % len(parts) ** 3
    words = (
        "".join(parts[n // len(parts) ** k % len(parts)] for k in range(3))
        for n in word_ids
    )
    return " ".join(
        word + ("." if i % 11 == 10 else "") for i, word in enumerate(words)
    )


# Covers null and duplicate IDs; null, empty, blank and very long texts; a duplicate row; and a tie.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One"),
    (5, generate_text(5, 40)),
    (5, generate_text(5, 40)),
    (6, generate_text(5, 40)),
    (7, generate_text(7, 30)),
    (7, generate_text(8, 30)),
    (None, generate_text(9, 30)),
    (-8, "Ünïcödé wörds — 漢字 🙂 don't \x00 stop"),
    (9, generate_text(10, 30_000)),
    (10, "a" * 20_000),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add every column in ``CONFLICTING_COLUMNS`` with a placeholder value."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with a null ``source`` and the conflicting columns."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(2)
    return with_conflicting_columns(df.withColumn("source", lit(None).cast("string")))


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ``(vec_id, embedding)`` DataFrame with the conflicting columns."""
    records = [
        (vec_id, None if vector is None else list(vector)) for vec_id, vector in rows
    ]
    return with_conflicting_columns(
        create_local_dataframe(
            spark, records, "vec_id long, embedding array<double>"
        ).coalesce(2)
    )


def split_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return (text or "").encode().lower().split()


def find_connected_components(adjacency: np.ndarray, ids: Iterable[int]) -> list[int]:
    """Return the smallest ID reachable from each node of a symmetric adjacency matrix."""
    labels, previous = np.array(list(ids)), None
    while not np.array_equal(labels, previous):
        labels, previous = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1).clip(max=labels),
            labels,
        )
    return labels.tolist()
