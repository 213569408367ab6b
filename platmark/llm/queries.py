"""Predefined corpus jobs, each a function of ``(spark, data_dir)``.

``data_dir`` contains the ``documents``, ``labels``, ``pages`` and ``embeddings`` Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, lpad, sha2, size

from platmark.llm import (
    bpe,
    captures,
    domains,
    embedding_dedup,
    language_model,
    mixing,
    neighbours,
    packing,
    quality,
    simhash,
    toxicity,
    warc,
)
from platmark.llm.labelled import in_fold
from platmark.llm.texts import use_small_batches
from platmark.llm.vocabulary import Vocabulary
from platmark.runtime import scratch_path

# (number of folds, held-out fold) for each model.
QUALITY_HOLDOUT = (3, 1)
TOXICITY_HOLDOUT = (5, 0)
LANGUAGE_HOLDOUT = (5, 1)

# Downsample English relative to the crawl, and limit the largest source to 5%.
TRAINING_MIX = mixing.MixTargets(
    domains={"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}, sources={"src0": 0.05}
)

# DuckDB reference query for the expected output of ``warc_round_trip``.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS body FROM pages),
ranked AS (
    SELECT
        *,
        strlen(body) >= 1000 AND row_number() OVER newest_first > 1 AS repeats,
        first_value(page_id) OVER newest_first AS newest
    FROM payloads
    WINDOW newest_first AS (PARTITION BY body ORDER BY page_id DESC NULLS LAST)
)
SELECT
    page_id,
    strlen(body) AS payload_bytes,
    sha1(body) AS payload_digest,
    CASE WHEN repeats THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN repeats THEN newest END AS refers_to
FROM ranked
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, configuring the session with small Arrow batches for long texts."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier, excluding its held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(~in_fold(*QUALITY_HOLDOUT))
    return quality.fit_quality(read_table(spark, data_dir, "documents"), labels)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity grammar's insult lexicon, excluding its held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(~in_fold(*TOXICITY_HOLDOUT))
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def train_domain_model(spark: SparkSession, data_dir: str) -> domains.DomainModel:
    """Train the mix's domain classifier on the labelled documents, with ``lang`` as the target."""
    docs = read_table(spark, data_dir, "documents")
    labelled_ids = read_table(spark, data_dir, "labels").select("doc_id")
    labels = docs.select("doc_id", col("lang").alias("domain")).join(
        labelled_ids, "doc_id", "semi"
    )
    return domains.fit_domains(docs, labels, list(TRAINING_MIX.domains))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), Vocabulary.load()
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, and its sampling rate and copies in the mix."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.fit_mix(
        docs, train_domain_model(spark, data_dir), TRAINING_MIX
    ).documents


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, with duplicate payloads as revisit records, and read them back."""
    warc_dir = scratch_path(spark)
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = warc.read_warc(spark, warc_dir).drop("warc_headers", "http_headers")
    resolved = captures.resolve_revisits(
        captures.assemble_captures(records, keep_bodies=False)
    )
    payload_record = coalesce("original.response", "response")
    return resolved.select(
        captures.metadata_field("metadata", "page-id").cast("long").alias("page_id"),
        payload_record.payload_bytes.alias("payload_bytes"),
        payload_record.payload_digest.alias("payload_digest"),
        "response.record_type",
        captures.metadata_field("original.metadata", "page-id")
        .cast("long")
        .alias("refers_to"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, train_quality_model(spark, data_dir)).select(
        "doc_id", in_fold(*QUALITY_HOLDOUT).alias("held_out"), "score", "predicted"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    groups = simhash.simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, k=20)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the recurrent model and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    model = language_model.fit_language_model(docs.where(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its number of matched clauses."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        "predicted",
        size("clauses").alias("n_clauses"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences and write them to a scratch path."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load()
    sequences = packing.pack_texts(
        docs, vocabulary, packing.SequenceLayout(end_id=vocabulary.size)
    )
    return packing.write_packed(sequences, scratch_path(spark))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges (cosine similarity threshold 0.95), component and keep flag."""
    return embedding_dedup.embedding_groups(
        read_table(spark, data_dir, "embeddings"), 0.95
    )
