"""Test the quality classifier's FTRL updates, sampling, edge cases and held-out accuracy."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from platmark.llm import queries
from platmark.llm.labelled import sample_labelled_examples
from platmark.llm.ngrams import hashed_ngrams
from platmark.llm.quality import (
    QualitySettings,
    fit_quality,
    update_ftrl_state,
    keep_good,
    compute_ftrl_weights,
    score_quality,
)
from platmark.runtime import create_local_dataframe
from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

FAST_SETTINGS = QualitySettings(rounds=2, shards=2, hash_bits=14)


def uppercase_with_exclamations(text):
    return "!! ".join(text.upper().split())


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def lessons(spark):
    texts = [
        (
            n,
            (
                generate_text(n, 60)
                if n % 2
                else uppercase_with_exclamations(generate_text(n, 60))
            ),
        )
        for n in range(60)
    ]
    return documents(spark, texts), labels(spark, [(n, n % 2) for n in range(60)])


@pytest.fixture(scope="module")
def model(lessons):
    return fit_quality(*lessons, FAST_SETTINGS)


def test_unregularized_ftrl_matches_adagrad():
    settings = QualitySettings(l1=0, l2=0)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 5))
    weights = np.zeros(5)
    squared_grad_sum = np.zeros(5)
    for features in rng.normal(size=(50, 5)):
        update_ftrl_state(settings, state, np.arange(5), features, features[0] > 0)
        gradient = (
            1 / (1 + np.exp(-weights @ features)) - (features[0] > 0)
        ) * features
        squared_grad_sum += gradient**2
        weights -= (
            settings.rate * gradient / (settings.damping + np.sqrt(squared_grad_sum))
        )
    assert compute_ftrl_weights(settings, *state) == pytest.approx(weights)


def test_ngrams_respect_word_order_and_document_boundaries():
    single_doc_buckets, _ = hashed_ngrams(pa.array(["red fox"]), 2, 18)
    buckets, _ = hashed_ngrams(pa.array(["red", "red fox", None, "fox red"]), 2, 18)
    assert list(buckets[1]) == list(single_doc_buckets[0]) != list(buckets[3])
    assert list(buckets.lengths()) == [2, 5, 0, 5]


def test_unseen_words_are_classified_by_word_shape(spark, model):
    clean_text = generate_text(1, 50, "zu be fi go xa")
    docs = documents(
        spark, [(1, clean_text), (0, uppercase_with_exclamations(clean_text))]
    )
    assert_rows_equal(
        score_quality(docs, model).select("doc_id", "predicted"), [(1, 1), (0, 0)]
    )
    assert_rows_equal(keep_good(docs, model), docs.where("doc_id = 1"))
    assert np.mean(model.weights == 0) > 0.9


def test_training_is_independent_of_partitioning(lessons, model):
    docs, labels_df = lessons
    assert list(
        fit_quality(docs.repartition(5), labels_df, FAST_SETTINGS).weights
    ) == list(model.weights)


def test_scores_all_edge_case_rows(odd_docs, no_docs, model):
    scored = score_quality(odd_docs, model).toPandas()
    assert len(scored) == len(EDGE_CASE_TEXTS) and scored.score.between(0, 1).all()
    assert list(scored.predicted) == list(scored.score >= 0.5) and set(scored.row) == {
        "extra"
    }
    for equivalent_ids in ([1, 2, 3], [5, 6]):
        assert scored.score[scored.doc_id.isin(equivalent_ids)].nunique() == 1
    assert score_quality(no_docs, model).collect() == []


def test_model_fit_without_labels_accepts_all_documents(spark, odd_docs):
    model = fit_quality(odd_docs, labels(spark, []), FAST_SETTINGS)
    assert_rows_equal(
        score_quality(odd_docs, model).select("score", "predicted").distinct(),
        [(0.5, 1)],
    )


def test_sampling_respects_limit_and_skips_null_or_conflicting_labels(spark, odd_docs):
    labels_df = labels(
        spark, [(1, 0), (2, None), (4, 0), (4, 1), (5, 1), (5, 1), (None, 1), (99, 1)]
    )
    examples_df = sample_labelled_examples(odd_docs, labels_df, "quality", 10)
    assert_rows_equal(examples_df, [(1, 0, ""), (5, 1, generate_text(5, 40))])
    assert sample_labelled_examples(odd_docs, labels_df, "quality", 1).count() == 1


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    scored = queries.quality_scores(spark, data_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9
