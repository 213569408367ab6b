"""Corpus pipeline that filters, deduplicates, resamples and tokenizes raw documents.

Each stage is a function of ``(spark, docs, sf_dir)`` applied to the previous stage's output.
``sf_dir`` is the corpus directory, whose labelled documents are used to train the classifiers. All
stages except the last return input rows unchanged, including any extra columns. Null text is
treated as empty, documents with a null id are processed normally, and empty input yields empty
output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from platmark.llm import bpe, mixing, quality, queries, simhash, toxicity
from platmark.llm.vocabulary import Vocabulary
from platmark.runtime import scratch_path, session_builder
from platmark.sources.store import Workspace, compute_fingerprint


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which scores the full text.

    Identical texts get the same result. Null and empty texts are scored by the model's intercept.
    Documents scoring exactly 0.5 are kept.
    """
    return quality.keep_good(docs, queries.train_quality_model(spark, sf_dir))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain abusive clauses anywhere in the text.

    Identical texts get the same result. Null and empty texts are kept. Documents scoring exactly
    0.5 are dropped.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash within Hamming distance 3, keeping the smallest id in each group.

    Null ids sort last, exact duplicate rows are reduced to one, and all texts without words form a
    single group.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashSettings(shingle_words=3, radius=3)
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target domain and source weights.

    Each occurrence of a duplicate row is counted and sampled. A null source is treated as an
    unlisted source, and a text without words is kept exactly once.
    """
    mix = mixing.fit_mix(
        docs, queries.train_domain_model(spark, sf_dir), queries.TRAINING_MIX
    )
    return mixing.resample(docs, mix)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``; ``bpe.decode`` recovers the original text.

    All rows are kept, null or empty text yields no ids, and existing ``ids`` or ``n_tokens``
    columns are overwritten.
    """
    return bpe.encode(docs, Vocabulary.load()).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_targets),
    ("bpe", encode),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, edition: str = ""
) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to shared storage.

    Results are stored by stage name in the ``output`` workspace, which defaults to a new one in the
    checkpoint directory. A rerun with the same corpus and ``edition`` skips completed stages. Use a
    new edition after modifying the corpus in place or changing a stage's settings.
    """
    fingerprint = compute_fingerprint(sf_dir, edition, [name for name, _ in STAGES])
    workspace = Workspace(spark, output or scratch_path(spark), fingerprint)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = workspace[name]
        latest_version = table.latest()
        is_complete = latest_version is not None and latest_version.stamp == fingerprint
        docs = (
            table.read() if is_complete else table.replace(stage(spark, docs, sf_dir))
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print each stage's row count and output paths."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "--input", required=True, help="folder with the corpus's Parquet tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder in which the stages are stored"
    )
    parser.add_argument(
        "--edition", default="", help="a new name builds all stages again"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    run(spark, options.input, options.output, options.edition)
    for name, _ in STAGES:
        table = Workspace(spark, options.output)[name]
        print(name, table.read().count(), *table.folders())


if __name__ == "__main__":
    main()
